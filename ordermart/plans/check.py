"""Step 3: run the data quality checks on the stored models and save the results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from ordermart.models import Models
from ordermart.operators.joins import union_all
from ordermart.quality.checks import (
    CHECK_LABELS,
    ERROR,
    Check,
    group_by_model,
    evaluate,
)
from ordermart.quality.declared import ALL_CHECKS
from ordermart.quality.quarantine import (
    to_quarantine_records,
    rejected,
    with_failed_checks,
)
from ordermart.scratch import scratch_tables
from ordermart.session import run_in_parallel
from ordermart.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "check_results"


class CheckResult(NamedTuple):
    """The outcome of one check."""

    name: str
    failures: int
    status: str


def run_checks(
    warehouse: Warehouse,
    checks: Sequence[Check] = ALL_CHECKS,
    row_counts: Mapping[str, int] | None = None,
) -> list[CheckResult]:
    """Evaluate every check, even if some fail, and store the results in one table.

    If a check could not be evaluated, this raises after the results have been stored.
    ``row_counts`` holds the counts of freshly written tables, to avoid recounting them.
    """
    table = warehouse.audit(CHECK_RESULTS_TABLE)
    models = Models.from_warehouse(warehouse, row_counts)
    table.replace(evaluate(checks, models), "The failures of each check, last run.")
    results_df = table.read().select(
        concat_ws(".", *CHECK_LABELS), "failures", "status"
    )
    results = sorted(CheckResult(*row) for row in results_df.collect())
    failed = [result for result in results if result.failures]
    rules = {check.name: check.rule for check in checks}
    for result in failed:
        log.warning(
            "%s: %d failures. %s", result.name, result.failures, rules[result.name]
        )
    log.info("%d of %d checks failed", len(failed), len(results))
    if errored := [result.name for result in results if result.status == ERROR]:
        raise RuntimeError(f"checks could not be evaluated: {', '.join(errored)}")
    return results


def failing_rows(
    warehouse: Warehouse, name: str, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return the rows that fail the named check, such as ``fact_sales.price.not_null``."""
    for check in checks:
        if check.name == name:
            return check.failing_rows(Models.from_warehouse(warehouse))
    raise KeyError(f"no check is called {name}")


def quarantine(
    warehouse: Warehouse, model: str, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Copy a model's rows that fail any check to the audit layer, with their failure reasons."""
    table = warehouse.audit(f"{model}_quarantine")
    with scratch_tables(warehouse.spark) as materialise:
        checked_df = with_failed_checks(
            Models.from_warehouse(warehouse), model, checks, materialise
        )
        table.replace(rejected(checked_df), f"The rows of {model} that break a check.")
    return table.read()


def quarantine_all(
    warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Overwrite the quarantine table with all models' failing rows and their failure reasons."""
    table = warehouse.audit("quarantine")
    models = Models.from_warehouse(warehouse)
    with scratch_tables(warehouse.spark) as materialise:

        def build_quarantine_records(model: str) -> DataFrame:
            return to_quarantine_records(
                model, with_failed_checks(models, model, checks, materialise)
            )

        quarantine_df = union_all(
            run_in_parallel(
                warehouse.spark, build_quarantine_records, group_by_model(checks)
            )
        )
        table.replace(quarantine_df, "Every row of any model that breaks a check.")
    return table.read()
