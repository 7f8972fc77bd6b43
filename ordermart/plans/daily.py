"""Daily pipeline: run the load, build and check steps and write a combined report."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ordermart.plans.build import build_warehouse
from ordermart.plans.check import run_checks
from ordermart.plans.load import load_raw
from ordermart.quality.checks import ERROR, PASS, Check
from ordermart.quality.declared import ALL_CHECKS
from ordermart.session import create_small_df
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_REPORT_TABLE = "run_report"

# A report row without the step column: (name, amount, status).
ReportRow = tuple[str, int | None, str]


@dataclass
class DailyRun:
    """A single pipeline run over a directory of exports.

    Requires all nine exports and fully overwrites its tables, so no data from a previous run
    remains. Runs are idempotent, and an interrupted run can simply be restarted.
    """

    warehouse: Warehouse
    source_dir: str
    checks: Sequence[Check] = ALL_CHECKS
    extensions: Collection[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    retry_delay_seconds: float = 300
    _row_counts: Mapping[str, int] | None = field(default=None, init=False, repr=False)

    def run(self) -> bool:
        """Run the steps in order, write the report and return whether all checks passed.

        A step that raises is retried once. If the retry fails, the error is recorded in the report
        and re-raised, skipping the remaining steps. Failed checks do not roll back built tables.
        """
        report_rows = []
        for name, step in {
            "load": self.load,
            "build": self.build,
            "check": self.check,
        }.items():
            start_time = time.monotonic()
            try:
                report_rows += [
                    (name, *row)
                    for row in self._with_retry(
                        name, step, _row_counts_by_table(report_rows)
                    )
                ]
            except Exception as error:
                self._store_report(
                    [*report_rows, (name, type(error).__name__, None, ERROR)]
                )
                raise
            log.info("%s took %.0f s", name, time.monotonic() - start_time)
        self._store_report(report_rows)
        return all(status == PASS for *_, status in report_rows)

    def load(self) -> list[ReportRow]:
        """Overwrite the raw tables and report their row counts."""
        loaded_tables = load_raw(
            self.warehouse, self.source_dir, self.aliases, required=RAW_SCHEMAS
        )
        return [(table.table_name, table.row_count, PASS) for table in loaded_tables]

    def build(self) -> list[ReportRow]:
        """Rebuild the views and marts and report their row counts."""
        built_models = build_warehouse(
            self.warehouse, self.extensions, self._row_counts
        )
        return [(model.model, model.row_count, PASS) for model in built_models]

    def check(self) -> list[ReportRow]:
        """Run the data quality checks and report their failure counts."""
        return run_checks(self.warehouse, self.checks, self._row_counts)

    def report(self) -> DataFrame:
        """Read the report of the latest run on this warehouse."""
        return self.warehouse.audit(RUN_REPORT_TABLE).read()

    def _with_retry(
        self,
        name: str,
        step: Callable[[], list[ReportRow]],
        row_counts: Mapping[str, int],
    ) -> list[ReportRow]:
        """Run a step, retrying once on failure.

        Only the first attempt uses ``row_counts``, as tables may be repaired before the retry.
        """
        self._row_counts = row_counts
        try:
            return step()
        except Exception as error:
            log.warning(
                "%s failed, next try in %s s: %s", name, self.retry_delay_seconds, error
            )
        finally:
            self._row_counts = None
        time.sleep(self.retry_delay_seconds)
        return step()

    def _store_report(self, report_rows: list[tuple]) -> None:
        schema = "step string, name string, amount bigint, status string"
        report_df = create_small_df(self.warehouse.spark, report_rows, schema).coalesce(
            1
        )
        self.warehouse.audit(RUN_REPORT_TABLE).replace(
            report_df, "What the last daily run did and found."
        )


def _row_counts_by_table(report_rows: list[tuple]) -> dict[str, int]:
    """Return row counts by table, skipping undeclared exports, which may share a model's name."""
    return {
        name: count
        for step, name, count, _ in report_rows
        if step == "build" or name in RAW_SCHEMAS
    }
