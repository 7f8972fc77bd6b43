"""Classify URLs against an arbitrarily large rule set, using only Spark SQL functions.

Matching every rule against every URL would require a cross join. However, most rules contain a
complete token (a run of letters and digits) that every matching URL must also contain. Each rule
is indexed by its least frequent token across the URLs. Joining URL tokens to this inverted index
yields candidate rules, and regular expressions are evaluated only for those candidates.

The rules table has the columns ``kind``, ``rule`` and ``verdict`` (``allow`` or ``block``):

- A ``site`` rule is a host and a path, such as ``example.net/en/``. It matches that host and its
  subdomains when the URL path starts with the rule's path.
- A ``pattern`` rule matches anywhere in the host, path and query, ignoring ASCII case. ``*``
  matches any text; ``^`` matches the start, the end or any character outside ``[A-Za-z0-9]``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from ordermart.llm.columns import ascii_lower, null_to_empty
from ordermart.operators.joins import splittable_join
from ordermart.scratch import store

SITE, PATTERN = "site", "pattern"
ALLOW, BLOCK = "allow", "block"

# URL patterns that rarely yield useful training text: gambling, adult and pharma spam sites, ads,
# link farms, login and checkout pages, session links and executables.
UNWANTED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^cheap^pills^",
    "^viagra^",
    "^ads^",
    "^adserver^",
    "^click^*^track^",
    "^spam^",
    "^link^farm^",
    "/wp-login.php^",
    "/wp-admin/",
    "/login^",
    "/cart^",
    "/checkout^",
    "^sessionid=",
    ".exe^",
)

# Sentinel token added to every URL so that rules without a complete token are still evaluated.
ANY_URL = ""

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame from (kind, rule, verdict) tuples. Read large lists from files."""
    rule_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    df = spark.range(1, numPartitions=1).select(explode(rule_array).alias("fields"))
    columns = ("kind", "rule", "verdict")
    return df.select(*(col("fields")[i].alias(name) for i, name in enumerate(columns)))


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``rule_kind`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Site rules
    take precedence over patterns, then longer rules over shorter ones, then block over allow.
    Unmatched URLs are allowed and get a null rule.

    Each input row is returned once. Existing columns with these names are overwritten and all
    others are preserved. URLs are never truncated, and duplicates are evaluated once. Rules that
    contain a null, are empty or have an unknown kind or verdict are ignored. Either input may be
    empty.
    """
    host, path, query = (
        regexp_extract(null_to_empty("url"), _URL_PARTS, group) for group in (1, 2, 3)
    )
    parsed = pages.drop("rule", "rule_kind", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    keyed_pages = parsed.select(
        concat("host", "path", query).alias("address"), struct("*").alias("page")
    )
    tokens = url_tokens(keyed_pages.select("address").distinct())

    candidates = splittable_join(tokens, index_rules(rules, tokens), "token")
    precedence = struct(
        (col("kind") == SITE).alias("is_site"),
        length("rule").alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "rule",
        "kind",
        "verdict",
    )
    matches = candidates.filter(regexp_like("address", "regex"))
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    return splittable_join(keyed_pages, best_matches, "address", "left").select(
        "page.*",
        "winner.rule",
        col("winner.kind").alias("rule_kind"),
        coalesce("winner.verdict", lit(ALLOW)).alias("verdict"),
    )


def url_tokens(addresses: DataFrame) -> DataFrame:
    """Tokenize each ``address`` into one row per distinct ``token``."""
    tokens = regexp_extract_all(ascii_lower("address"), lit("[a-z0-9]+"), 0)
    return addresses.withColumn("token", explode(array_union(tokens, lit([ANY_URL]))))


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each rule and its ``regex`` by the rule's least frequent ``token`` across the URLs.

    The index is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    is_valid = col("kind").isin(SITE, PATTERN) & col("verdict").isin(ALLOW, BLOCK)
    rules = (
        rules.select("kind", "rule", "verdict")
        .filter(is_valid & (col("rule") != ""))
        .distinct()
    )
    rule_tokens = store(
        rules.withColumn("token", explode(array_append(_literal_tokens(), ANY_URL)))
    )

    matched = splittable_join(tokens, rule_tokens.select("token"), "token", "left_semi")
    token_counts = splittable_join(
        rule_tokens, matched.groupBy("token").count(), "token", "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    index = token_counts.groupBy(rules.columns).agg(
        min_by("token", sort_key).alias("token")
    )
    regex = when(col("kind") == SITE, _site_regex()).otherwise(_pattern_regex())
    return store(index.withColumn("regex", regex))


def _literal_tokens() -> Column:
    """Extract rule tokens delimited on both sides, which any matching URL has as whole tokens."""
    site_pattern = concat(lit("^"), _site_host(), lit("^"), _site_path())
    pattern = when(col("kind") == SITE, site_pattern).otherwise(col("rule"))
    token_regex = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    return regexp_extract_all(ascii_lower(pattern), lit(token_regex), 0)


def _site_host() -> Column:
    return ascii_lower(substring_index("rule", "/", 1))


def _site_path() -> Column:
    return regexp_replace("rule", "^[^/]+", "")


def _site_regex() -> Column:
    host = _escape_regex(_site_host())
    path = _escape_regex(_site_path())
    return concat(lit(r"\A(?:[^/?]*\.)?"), host, lit("(?![^/?])"), path)


def _pattern_regex() -> Column:
    with_wildcards = replace(_escape_regex(col("rule")), lit(r"\*"), lit(".*"))
    with_separators = replace(with_wildcards, lit(r"\^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    return concat(lit("(?is)"), with_separators)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
