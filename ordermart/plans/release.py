"""Write-audit-publish: publish an export's star schema only if data quality has not regressed.

Each export is built into its own partition directories. All five published views filter on the
latest published date in the decisions table. Writing a decision is therefore the only step
visible to readers, and it switches all marts at once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.files import escape_glob
from ordermart.functions.money import sum_money
from ordermart.models import Models
from ordermart.models.publish import describe_columns
from ordermart.models.registry import STAR_SCHEMA
from ordermart.models.staging import STAGING_VIEWS
from ordermart.plans.history import CheckHistory
from ordermart.quality.checks import Check, KeyCheck
from ordermart.quality.declared import ALL_CHECKS
from ordermart.scratch import scratch_tables
from ordermart.session import run_in_parallel, create_small_df
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse import StoredTable, Warehouse
from ordermart.warehouse.quoting import quote_identifier

log = logging.getLogger(__name__)

PUBLISHED, HELD = "published", "held"

DECISIONS_SCHEMA = (
    "export_date date, decision string, new_failing_checks int, shrunk_marts int, "
    "published_date date"
)
TOTALS_SCHEMA = "published_date date, line_count bigint, revenue decimal(28,2)"


@dataclass(frozen=True)
class Publisher:
    """Publishes or holds exports in date order, using the last published one as the baseline.

    An export is held if it fails a check that the baseline passed, or if a mart's row count drops
    below ``least_share`` of the baseline's. The first export is always published.

    Set ``from_archive`` if an export's raw tables are filtered from archive tables holding many
    exports. The archive is then scanned once, instead of once per mart and check.
    """

    warehouse: Warehouse
    checks: Sequence[Check] = ALL_CHECKS
    least_share: Fraction = Fraction(9, 10)
    from_archive: bool = False

    def offer(self, day: date, export: Models) -> bool:
        """Build and audit an export, record the decision and return whether it was published.

        A run interrupted before the decision is written has no effect on readers. Resubmitting an
        export returns its existing decision.
        """
        decisions_table = self._log("publish_decisions", DECISIONS_SCHEMA)
        prior_decisions = {
            row.export_date: row for row in decisions_table.read().collect()
        }
        baseline_date = (
            prior_decisions[max(prior_decisions)].published_date
            if prior_decisions
            else None
        )
        if day in prior_decisions:
            self._note_totals(baseline_date)
            return prior_decisions[day].decision == PUBLISHED
        if prior_decisions and day < max(prior_decisions):
            raise ValueError(
                f"the export of {day} is older than one that has been decided on"
            )

        history = CheckHistory.of(self.warehouse, "publish_checks")
        with (
            self._read_once(export) if self.from_archive else nullcontext(export)
        ) as source:
            history.record({day: self._build(day, source)}, self.checks)
        new_failures = shrunk_marts = 0
        if baseline_date:
            self._note_totals(baseline_date)
            baseline = history.failing(baseline_date)
            current = history.failing(day)
            new_failures = sum(
                failed and baseline.get(name) is False
                for name, failed in current.items()
            )
            count_pairs = zip(
                self._sizes(day, history), self._sizes(baseline_date, history)
            )
            shrunk_marts = sum(
                count < self.least_share * baseline_count
                for count, baseline_count in count_pairs
            )
        else:
            self._define_views(day, decisions_table)

        decision, published_date = (
            (HELD, baseline_date) if new_failures or shrunk_marts else (PUBLISHED, day)
        )
        log.info(
            "%s is %s: %d new failures, %d shrunk marts",
            day,
            decision,
            new_failures,
            shrunk_marts,
        )
        _append(
            decisions_table, (day, decision, new_failures, shrunk_marts, published_date)
        )
        self._note_totals(published_date)
        return decision == PUBLISHED

    def published(self, mart: str) -> DataFrame:
        """Read the published view of a mart."""
        return self.warehouse.spark.table(
            quote_identifier(self.warehouse.layers.published, mart)
        )

    def report(self) -> DataFrame:
        """Return each decision with the published line count and revenue right after it."""
        decisions_df = self._log("publish_decisions", DECISIONS_SCHEMA).read()
        totals_df = self._log("published_totals", TOTALS_SCHEMA).read()
        joined_df = decisions_df.join(totals_df, "published_date", "left")
        return joined_df.select(*decisions_df.columns, "line_count", "revenue")

    @contextmanager
    def _read_once(self, export: Models) -> Iterator[Models]:
        """Yield the export with scratch copies of the raw tables that key checks would rescan."""
        key_checked_models = {
            check.model for check in self.checks if isinstance(check, KeyCheck)
        }
        tables = [
            view.source
            for view in STAGING_VIEWS.values()
            if view.name in key_checked_models
        ]
        with scratch_tables(export.spark) as materialize:
            scratch_dfs, row_counts = _write_and_count(
                export, tables, lambda _, df: materialize(df)
            )
            raw_dfs = {table: export[table] for table in RAW_SCHEMAS} | scratch_dfs
            yield Models(export.spark, raw_dfs.get, row_counts)

    def _build(self, day: date, export: Models) -> Models:
        """Write the marts to unpublished partitions and return models backed by those files."""

        def write_mart(mart: str, df: DataFrame) -> DataFrame:
            path = self._folder(mart, day)
            df.write.parquet(path, "overwrite")
            return export.spark.read.schema(df.schema).parquet(escape_glob(path))

        marts, row_counts = _write_and_count(export, STAR_SCHEMA, write_mart)
        return Models(
            export.spark,
            lambda name: marts[name] if name in marts else export[name],
            export.row_counts | row_counts,
        )

    def _sizes(self, day: date, history: CheckHistory) -> list[int]:
        """Return mart row counts from the check history, scanning only marts without checks."""
        recorded_counts = history.row_counts(day)

        def get_row_count(mart: str) -> int:
            return (
                recorded_counts[mart]
                if mart in recorded_counts
                else self._built(mart, day).count()
            )

        return run_in_parallel(self.warehouse.spark, get_row_count, STAR_SCHEMA)

    def _define_views(self, day: date, decisions_table: StoredTable) -> None:
        for name, mart in STAR_SCHEMA.items():
            columns = describe_columns(name, self._built(name, day).columns)
            query = (
                f"SELECT {', '.join(columns)} "
                f"FROM parquet.{quote_identifier(escape_glob(self._folder(name)))} "
                f"WHERE export_date = (SELECT max(published_date) FROM {decisions_table.identifier})"
            )
            namespace = self.warehouse.layers.published
            self.warehouse.define_view(
                namespace, name, query, mart.description, columns
            )

    def _note_totals(self, published_date: date) -> None:
        """Record the published fact table's totals, unless already recorded for this date."""
        totals_table = self._log("published_totals", TOTALS_SCHEMA)
        if (
            totals_table.read()
            .filter(col("published_date") == published_date)
            .isEmpty()
        ):
            fact_df = self.published("fact_sales")
            _append(
                totals_table,
                (
                    published_date,
                    *fact_df.agg(F.count("*"), sum_money("total_amount")).first(),
                ),
            )

    def _log(self, name: str, schema: str) -> StoredTable:
        table = self.warehouse.audit(name)
        if not table.exists():
            table.replace(create_small_df(table.spark, [], schema))
        return table

    def _built(self, mart: str, day: date) -> DataFrame:
        return self.warehouse.spark.read.parquet(escape_glob(self._folder(mart, day)))

    def _folder(self, mart: str, day: date | None = None) -> str:
        return f"{self.warehouse.root}/releases/{mart}" + (
            f"/export_date={day}" if day else ""
        )


def _write_and_count(
    models: Models, names: Collection[str], write: Callable[[str, DataFrame], DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write tables in parallel and return the written DataFrames and row counts, keyed by name."""
    observations = {name: Observation() for name in names}

    def write_with_count(name: str) -> DataFrame:
        return write(
            name, models[name].observe(observations[name], F.count("*").alias("rows"))
        )

    written_dfs = dict(
        zip(names, run_in_parallel(models.spark, write_with_count, names))
    )
    return written_dfs, {name: observations[name].get["rows"] for name in names}


def _append(table: StoredTable, row: tuple) -> None:
    existing_df = table.read()
    table.replace(
        existing_df.union(
            create_small_df(table.spark, [row], existing_df.schema)
        ).coalesce(1)
    )
