"""Test URL rule matching through the token index. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from ordermart.llm.url_filter import (
    index_rules,
    classify_urls,
    create_rule_table,
    url_tokens,
)
from ordermart.session import create_small_df
from tests.llm.corpora import uses_python_worker, with_conflicting_columns


def run_url_filter(spark, urls, rules):
    pages_df = create_small_df(spark, enumerate(urls), "page_id long, url string")
    input_df = with_conflicting_columns(
        pages_df, "address", "token", "rule", "host", "page", "winner"
    )
    result = classify_urls(input_df, create_rule_table(spark, rules))
    assert not uses_python_worker(result)
    return sorted(result.select("page_id", "host", "path", "rule", "verdict").collect())


def matches_rule(kind, rule, host, path, query):
    if kind == "site":
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )
    wildcards = {"*": ".*", "^": r"(\A|[^a-z0-9]|\Z)"}
    regex = "".join(
        wildcards.get(character) or re.escape(character) for character in rule
    )
    return re.search(regex, host + path + query, re.IGNORECASE)


@pytest.mark.usefixtures("many_partitions")
def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def random_url_part(separators, max_words):
        words = rng.choices(["a", "ab", "b", "ad", "c1"], k=rng.randint(1, max_words))
        return "".join(word + rng.choice(separators) for word in words)[:-1]

    rules = [
        ("site", random_url_part(".", 2) + ".ab" + rng.choice(["", "/", "/a"]))
        for _ in range(12)
    ]
    rules += [
        ("pattern", rng.choice(["", "^", "/"]) + random_url_part("./^*-", 5) + "-")
        for _ in range(60)
    ]
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in rules]
    split_urls = [
        (
            random_url_part(".", 4),
            "/" + random_url_part("/-.", 4),
            "?" + random_url_part("=&", 2),
        )
        for _ in range(500)
    ]
    rows = run_url_filter(
        spark, ["http://" + "".join(parts) for parts in split_urls], rules
    )
    for parts, row in zip(split_urls, rows, strict=True):
        matching_rules = [
            (kind, len(rule), verdict, rule)
            for kind, rule, verdict in rules
            if matches_rule(kind, rule, *parts)
        ]
        assert (row.verdict, row.rule) == max(matching_rules, default=("allow", None))[
            -2:
        ]
    assert len({row.rule for row in rows}) > 15


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    addresses = create_small_df(
        spark, [("x.com/ads/1",), ("y.com/ads/top/",)], "address string"
    )
    expected = {".com/ads/top/": "top", "rare.com/*never": "com", "ad*top": ""}
    rules = create_rule_table(spark, [("pattern", rule, "block") for rule in expected])
    index = index_rules(rules, url_tokens(addresses))
    assert dict(index.select("rule", "token").collect()) == expected
