"""Ingest payment export files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ordermart.functions.money import to_amount, sum_money
from ordermart.scratch import scratch_tables
from ordermart.sources.landed import ParsedExports, export_name
from ordermart.streaming.job import StreamJob

_TABLE = "raw_order_payments"


class PaymentFileLoad(StreamJob):
    """Append each landed payment export exactly once, accepting or rejecting the file as a whole.

    The ``refusals`` table lists each rejected file with its invalid header or records.
    """

    sources = ("landed_files",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.payments = self.table("payments")
        self.refusals = self.table("refusals")

    def transform(self, landed_files: DataFrame) -> DataFrame:
        return landed_files.filter(col("file_path") == export_name(_TABLE))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize:
            parsed = ParsedExports.parse(batch_df, _TABLE, keep=materialize)
            self.payments.write(parsed.whole_files(), batch_id)
            self.refusals.write(parsed.rejects(), batch_id)

    def result(self) -> DataFrame:
        """Return control totals for the loaded payments by payment type."""
        return (
            self.payments.read()
            .groupBy("payment_type")
            .agg(
                count_distinct("file_id").alias("file_count"),
                count("*").alias("payment_count"),
                sum_money(to_amount("payment_value")).alias("paid_total"),
            )
        )
