"""Data quality check types, evaluated in batches to minimize table scans."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import and_
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordermart.models import Models
from ordermart.operators.joins import (
    is_broadcastable,
    splittable_join,
    union_all,
    find_unmatched,
)
from ordermart.scratch import scratch_tables
from ordermart.session import run_in_parallel, create_small_df

log = logging.getLogger(__name__)

PASS, FAIL, ERROR = "pass", "fail", "error"
CHECK_LABELS = ("model", "column_name", "kind")

# At or above this row count, shuffling key digests saves more than the second scan costs.
MIN_ROWS_FOR_DIGESTS = 100_000
DIGEST_BITS = 48


@dataclass(frozen=True)
class Check(ABC):
    """A check on a model that passes if no rows fail. ``rule`` is its readable description."""

    model: str
    column_name: str
    kind: str
    rule: str

    @property
    def name(self) -> str:
        """The check's unique name, such as ``fact_sales.price.not_null``."""
        return f"{self.model}.{self.column_name}.{self.kind}"

    def names_column(self, column: str) -> bool:
        """Return whether the check applies to the given column of its model."""
        return column == self.column_name

    def labels(self) -> list[Column]:
        """Return the model, column name and kind as literal columns."""
        return [lit(getattr(self, label)).alias(label) for label in CHECK_LABELS]

    @abstractmethod
    def failing_rows(self, models: Models) -> DataFrame:
        """Return one row per failure."""

    def scan(self) -> Hashable:
        """Return the batch key. Checks with the same class and key share one query."""
        return self.name

    @classmethod
    def count_together(cls, checks: Sequence[Check], models: Models) -> Sequence[int]:
        """Return the failure count for each check in a batch that shares a ``scan`` key."""
        return [check.failing_rows(models).count() for check in checks]


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check that fails where ``broken`` is true. A null result is not a failure."""

    broken: Callable[[], Column]

    def failing_rows(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.broken())

    def scan(self) -> Hashable:
        return self.model

    @classmethod
    def count_together(
        cls, checks: Sequence[RowCheck], models: Models
    ) -> Sequence[int]:
        counts = (count_if(check.broken()) for check in checks)
        return models[checks[0].model].agg(*counts).first()


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check that validates each distinct value of ``columns`` once to avoid hot-key skew."""

    columns: tuple[str, ...]

    def names_column(self, column: str) -> bool:
        return column in self.columns

    @abstractmethod
    def offenders(self, models: Models) -> DataFrame:
        """Return the values that fail the check, each followed by its ``row_count``."""

    @abstractmethod
    def places(self) -> list[tuple[str, ...]]:
        """Return the column sets in which a failing value may appear."""


@dataclass(frozen=True)
class KeyCheck(ValueCheck):
    """A uniqueness check that reports one failure per duplicated key."""

    ignore_nulls: bool

    def applies(self) -> Column:
        """Return a predicate that selects the rows to check."""
        required = self.columns if self.ignore_nulls else ()
        return reduce(and_, (col(column).isNotNull() for column in required), lit(True))

    def offenders(self, models: Models) -> DataFrame:
        return self._repeated(models[self.model])

    def places(self) -> list[tuple[str, ...]]:
        return [self.columns]

    def failing_rows(self, models: Models) -> DataFrame:
        return self.offenders(models)

    @classmethod
    def count_together(cls, checks: Sequence[Check], models: Models) -> Sequence[int]:
        """Count failures for ``checks``: one key check followed by row checks on its model."""
        key_check, *row_checks = checks
        return key_check._count(models, row_checks)

    def _count(self, models: Models, row_checks: Sequence[RowCheck]) -> Sequence[int]:
        """Count failures by shuffling short key digests, then only keys with a duplicate digest."""
        df = models[self.model]
        if models.row_count(self.model) < MIN_ROWS_FOR_DIGESTS:
            return self._tally(df, self.applies(), row_checks)
        digest = shiftrightunsigned(xxhash64(*self.columns), 64 - DIGEST_BITS)
        digest_counts = (
            df.filter(self.applies()).groupBy(digest.alias("_digest")).count()
        )
        with scratch_tables(df.sparkSession) as materialize:
            duplicate_digests = materialize(
                digest_counts.filter(col("count") > 1).select("_digest")
            )
            if is_broadcastable(duplicate_digests):
                flagged = df.join(
                    broadcast(duplicate_digests), digest == col("_digest"), "left"
                )
                return self._tally(
                    flagged, self.applies() & col("_digest").isNotNull(), row_checks
                )
        # This fallback groups every key of a large model, so run the row checks separately.
        row_failures = RowCheck.count_together(row_checks, models) if row_checks else ()
        return [self._repeated(df).count(), *row_failures]

    def _tally(
        self, df: DataFrame, key_filter: Column, row_checks: Sequence[RowCheck]
    ) -> Sequence[int]:
        """Count duplicate keys matching ``key_filter`` and all row check failures in one scan.

        Each row check's failures form one extra group alongside the key groups. A counter per
        check in every group would multiply the memory used per key.
        """
        conditions = array(key_filter, *(check.broken() for check in row_checks))
        matches = df.select("*", posexplode(conditions).alias("_check", "_hit")).filter(
            "_hit"
        )
        check_index = col("_check")
        group_size = col("count")
        key_columns = (when(check_index == 0, col(column)) for column in self.columns)
        groups = matches.groupBy(check_index, *key_columns).count()
        duplicate_count = count_if((check_index == 0) & (group_size > 1))
        row_failures = (
            F.sum(when(check_index == i, group_size))
            for i in range(1, len(row_checks) + 1)
        )
        return groups.agg(duplicate_count, *map(zeroifnull, row_failures)).first()

    def _repeated(self, df: DataFrame) -> DataFrame:
        grouped = df.filter(self.applies()).groupBy(*self.columns)
        return grouped.agg(F.count("*").alias("row_count")).filter(col("row_count") > 1)


@dataclass(frozen=True)
class RelationshipCheck(ValueCheck):
    """A foreign key check that fails for each row whose non-null key is not in the parent model.

    With ``per_value``, it fails once per distinct missing key across all ``columns``.
    """

    parent: str
    parent_column: str
    per_value: bool = False

    def offenders(self, models: Models) -> DataFrame:
        join_key = self.column_name
        child_keys = (
            models[self.model]
            .select(explode(array(*self.columns)).alias(join_key))
            .dropna()
        )
        parent_keys = models[self.parent].select(
            col(self.parent_column).alias(join_key)
        )
        return find_unmatched(
            child_keys.groupBy(join_key).agg(F.count("*").alias("row_count")),
            parent_keys,
        )

    def places(self) -> list[tuple[str, ...]]:
        return [(column,) for column in self.columns]

    def failing_rows(self, models: Models) -> DataFrame:
        if self.per_value:
            return self.offenders(models)
        orphans = self.offenders(models).select(self.column_name)
        return splittable_join(
            models[self.model], orphans, self.column_name, "left_semi"
        )

    def scan(self) -> Hashable:
        return self.model

    @classmethod
    def count_together(
        cls, checks: Sequence[RelationshipCheck], models: Models
    ) -> Sequence[int]:
        """Count all foreign key values in one scan and look them up in all parents at once."""
        targets = list(dict.fromkeys(check._target for check in checks))
        foreign_keys = list(
            dict.fromkeys(fk for check in checks for fk in check._links)
        )

        def build_join_key(column: str, target: tuple[str, str]) -> Column:
            """Build a struct with one field per target, since their key types may differ."""
            fields = (
                col(column) if other == target else lit(None) for other in targets
            )
            return struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))

        references = [
            struct(
                lit(i).alias("link"),
                isnull(column).alias("absent"),
                build_join_key(column, target).alias("value"),
            )
            for i, (column, target) in enumerate(foreign_keys)
        ]
        child_keys = (
            models[checks[0].model]
            .select(inline(array(*references)))
            .filter("not absent")
        )
        counts_per_fk = (count_if(col("link") == i) for i in range(len(foreign_keys)))
        key_counts = child_keys.groupBy("value").agg(
            array(*counts_per_fk).alias("rows")
        )
        parent_keys = union_all(
            models[parent].select(
                build_join_key(column, (parent, column)).alias("value")
            )
            for parent, column in targets
        )

        def count_orphans(check: RelationshipCheck) -> Column:
            row_count = sum(col("rows")[foreign_keys.index(fk)] for fk in check._links)
            return (
                count_if(row_count > 0)
                if check.per_value
                else zeroifnull(F.sum(row_count))
            )

        return (
            find_unmatched(key_counts, parent_keys)
            .agg(*map(count_orphans, checks))
            .first()
        )

    @property
    def _target(self) -> tuple[str, str]:
        return self.parent, self.parent_column

    @property
    def _links(self) -> list[tuple[str, tuple[str, str]]]:
        return [(column, self._target) for column in self.columns]


@dataclass(frozen=True)
class Assertion(Check):
    """A check that fails for each row ``query`` returns from the model and any ``other_models``."""

    query: Callable[..., DataFrame]
    other_models: tuple[str, ...]

    def failing_rows(self, models: Models) -> DataFrame:
        return self.query(*(models[name] for name in (self.model, *self.other_models)))


def not_null(model: str, column: str) -> RowCheck:
    """Build a check that the column contains no nulls."""
    return RowCheck(
        model, column, "not_null", "Never null.", lambda: col(column).isNull()
    )


def accepted_values(model: str, column: str, values: Sequence) -> RowCheck:
    """Build a check that the column contains only the listed values or null."""
    rule = f"One of {', '.join(map(str, values))}."
    return RowCheck(
        model, column, "accepted_values", rule, lambda: ~col(column).isin(*values)
    )


def expression_is_true(model: str, column: str, condition: str) -> RowCheck:
    """Build a check that the SQL ``<column> <condition>``, e.g. ``price >= 0``, is never false."""
    sql = f"{column} {condition}"
    return RowCheck(
        model, column, "expression_is_true", f"Always {sql}.", lambda: ~expr(sql)
    )


def unique(model: str, column: str) -> KeyCheck:
    """Build a check that the column's non-null values are unique."""
    return KeyCheck(
        model, column, "unique", "No value occurs twice.", (column,), ignore_nulls=True
    )


def unique_combination(model: str, *columns: str) -> KeyCheck:
    """Build a check that a composite key is unique, treating nulls as equal."""
    name = ",".join(columns)
    rule = f"No combination of {' and '.join(columns)} occurs twice."
    return KeyCheck(
        model, name, "unique_combination", rule, columns, ignore_nulls=False
    )


def relationships(
    model: str, column: str, parent: str, parent_column: str
) -> RelationshipCheck:
    """Build a check that every non-null foreign key exists in the parent model."""
    rule = f"Every value is found in {parent}.{parent_column}."
    return RelationshipCheck(
        model, column, "relationships", rule, (column,), parent, parent_column
    )


def row_assertion(
    model: str, column: str, rule: str, is_violation: Callable[[], Column]
) -> RowCheck:
    """Build a check for a row-level business rule."""
    return RowCheck(model, column, "assertion", rule, is_violation)


def coverage_assertion(
    model: str, subject: str, columns: Sequence[str], parent: str, parent_column: str
) -> RelationshipCheck:
    """Build a check that the parent model contains every value referenced by ``columns``."""
    rule = f"{parent}.{parent_column} has every value of {', '.join(columns)}."
    return RelationshipCheck(
        model,
        subject,
        "assertion",
        rule,
        tuple(columns),
        parent,
        parent_column,
        per_value=True,
    )


def assertion(
    model: str, subject: str, query: Callable[..., DataFrame], *other_models: str
) -> Assertion:
    """Build a check that ``query`` returns no rows, using its docstring to describe failures."""
    rule = f"There are none of these: {query.__doc__ or f'rows that are wrong in {subject}.'}"
    return Assertion(model, subject, "assertion", rule, query, other_models)


SomeCheck = TypeVar("SomeCheck", bound=Check)


def group_by_model(checks: Iterable[SomeCheck]) -> dict[str, list[SomeCheck]]:
    """Group checks by the model they validate."""
    groups: dict[str, list[SomeCheck]] = {}
    for check in checks:
        groups.setdefault(check.model, []).append(check)
    return groups


def find_rule_violations(
    df: DataFrame, checks: Sequence[RowCheck], *context: Column | str
) -> DataFrame:
    """Return one row per input row and failed check, using a single scan.

    Each row has the check's labels, the failing value as a ``bad_value`` string, and ``context``.
    """
    has_violation, violations = lit(False), []
    for check in checks:
        is_violation = check.broken()
        value = col(check.column_name).cast("string").alias("bad_value")
        has_violation |= is_violation
        violations.append(when(is_violation, struct(*check.labels(), value)))
    return df.filter(has_violation).select(
        inline(array_compact(array(*violations))), *context
    )


def status(failure_count: Column) -> Column:
    """Map a failure count to a status. A null count means the check could not run."""
    return when(failure_count == 0, PASS).when(failure_count > 0, FAIL).otherwise(ERROR)


def evaluate(checks: Sequence[Check], models: Models) -> DataFrame:
    """Run the checks and return one row per check with its labels, ``failures`` and ``status``."""
    counts = count_failures(checks, models)
    results = create_small_df(
        models.spark,
        (
            (check.model, check.column_name, check.kind, counts[check.name])
            for check in checks
        ),
        "model string, column_name string, kind string, failures bigint",
    )
    return results.coalesce(1).withColumn("status", status(col("failures")))


def count_failures(checks: Sequence[Check], models: Models) -> dict[str, int | None]:
    """Run the checks in parallel and return failure counts by check name.

    A model's row checks share one scan with its key check, which shuffles only the key, and its
    relationship checks share another. Only the counts are collected to the driver. A check that
    raises does not stop the others: its error is logged, and its count is None.
    """
    name_counts = Counter(check.name for check in checks)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"checks are declared twice: {duplicates}")

    def run_batch(batch: list[Check]) -> list[tuple[str, int | None]]:
        try:
            counts = batch[0].count_together(batch, models)
        except Exception:
            if len(batch) > 1:
                return [result for check in batch for result in run_batch([check])]
            log.exception("could not evaluate %s", batch[0].name)
            counts = [None]
        return [(check.name, count) for check, count in zip(batch, counts, strict=True)]

    batches = _merge_row_and_key_checks(group_by_shared_scan(checks))
    return dict(chain.from_iterable(run_in_parallel(models.spark, run_batch, batches)))


def group_by_shared_scan(checks: Iterable[Check]) -> list[list[Check]]:
    """Group checks by class and scan key, listing the groups that need a shuffle first."""
    groups: dict[Hashable, list[Check]] = {}
    for check in checks:
        groups.setdefault((type(check), check.scan()), []).append(check)
    return sorted(
        groups.values(), key=lambda group: (isinstance(group[0], RowCheck), -len(group))
    )


def _merge_row_and_key_checks(groups: Sequence[list[Check]]) -> list[list[Check]]:
    """Append each model's row checks to the group of its first key check, if it has one."""
    row_checks = {
        group[0].model: group for group in groups if type(group[0]) is RowCheck
    }
    other_groups = [
        (
            group + row_checks.pop(group[0].model, [])
            if type(group[0]) is KeyCheck
            else group
        )
        for group in groups
        if type(group[0]) is not RowCheck
    ]
    return [*other_groups, *row_checks.values()]
