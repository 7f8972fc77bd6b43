"""Read CSV files in parallel, using the same grammar regardless of file size.

Files are always read as lines, so Spark can split them into blocks at any offset. A line starts
either inside or outside a quoted field, and ``csv_text`` gives its final quote state for both
cases. A first scan summarizes each block. If no line leaves a quote open, each line is a record.
Otherwise the summaries determine each block's initial quote state. Records are then assembled
within each block, and only those that span block boundaries are merged afterwards. The same
parser splits all records into fields.

Gzip files are not splittable, so the task that reads one assembles its records without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from ordermart.functions import csv_text
from ordermart.session import create_small_df

_BLOCK_KEY = ["file", "block", "block_length"]
_BLOCK_START_SCHEMA = "file string, block long, block_length long, starts_open boolean, has_header boolean"


class ExportError(ValueError):
    """Raised when an export is invalid and cannot be loaded."""


class _BlockSummary(NamedTuple):
    """Quote and header state of a block. ``opens`` and ``resets`` treat it as a single line.

    ``headed`` is whether the first non-empty line matches the header, or None if there is none.
    ``special`` counts the lines that match the header or leave a quoted field open.
    """

    file: str
    start: int
    length: int
    opens: bool
    resets: bool
    headed: bool | None
    special: int


def read_header(spark: SparkSession, pattern: str) -> list[str]:
    """Return the column names from the first non-empty line of the matching files."""
    non_empty_df = _read_lines(spark, pattern).filter("filled")
    first_row = (
        non_empty_df.orderBy("file", "block", "line")
        .select(_split_line(col("text")))
        .first()
    )
    if first_row is None:
        raise ExportError(f"{pattern} has no header")
    return first_row[0]


def read_fields(spark: SparkSession, pattern: str, columns: list[str]) -> DataFrame:
    """Read the records of the matching files as string columns.

    Raises immediately if a file's header differs from ``columns`` or it has an unclosed quote.
    Other malformed records raise lazily, when they are read.
    """
    text = col("text")
    may_be_header = text.startswith(columns[0]) | text.startswith('"')
    matches_header = may_be_header & (_split_line(text) == lit(columns))
    lines_df = _read_lines(spark, pattern)

    file_blocks = _summarize_blocks(lines_df.withColumn("like_header", matches_header))
    header_checks = {
        blocks[0].file: first.headed
        for blocks in file_blocks
        if (first := _first_non_empty_block(blocks))
    }
    if not header_checks:
        raise ExportError(f"{pattern} has no header")
    if mismatched_files := [
        file for file, has_header in header_checks.items() if not has_header
    ]:
        raise ExportError(f"{mismatched_files[0]} does not have the header {columns}")
    if all(sum(block.special for block in blocks) <= 1 for blocks in file_blocks):
        records_df = lines_df.filter(col("filled") & ~matches_header)
    else:
        records_df = _assemble_records(lines_df, file_blocks)

    record = _strip_trailing_cr(text)
    parsed_df = records_df.select(
        record.alias("record"), csv_text.split_fields(record).alias("fields")
    )
    is_valid = (size("fields") == len(columns)) & csv_text.has_valid_quoting(
        col("record")
    )
    fields = when(is_valid, col("fields")).otherwise(
        _raise_error("unreadable record: ", "record")
    )
    field_exprs = (f"get(fields, {index})" for index in range(len(columns)))
    return (
        parsed_df.select(fields.alias("fields")).selectExpr(*field_exprs).toDF(*columns)
    )


def _read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each line with its position and quote state flags.

    ``resets`` marks lines whose final quote state does not depend on their initial state.
    """
    text = col("value")
    opens_quote = csv_text.starts_multiline_record(text)
    return spark.read.text(pattern, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_block_length").alias("block_length"),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        (~text.isin("", "\r")).alias("filled"),
        opens_quote.alias("opens"),
        (opens_quote != csv_text.ends_multiline_record(text)).alias("resets"),
    )


def _summarize_blocks(lines_df: DataFrame) -> list[list[_BlockSummary]]:
    """Return each file's block summaries in order, one per Spark input split."""
    transition = when(col("opens") | col("resets"), struct("line", "opens", "resets"))
    opens_quote = aggregate(
        sort_array(collect_list(transition)),
        lit(False),
        lambda in_quotes, line: _ends_in_quotes(
            in_quotes, line["opens"], line["resets"]
        ),
    )
    summaries_df = lines_df.groupBy(_BLOCK_KEY).agg(
        opens_quote,
        bool_or("resets"),
        expr("min_by(like_header, line) FILTER (WHERE filled)"),
        expr("count_if(like_header OR opens)"),
    )
    blocks = sorted(map(_BlockSummary._make, summaries_df.collect()))
    return [list(group) for _, group in groupby(blocks, attrgetter("file"))]


def _first_non_empty_block(blocks: list[_BlockSummary]) -> _BlockSummary | None:
    return next((block for block in blocks if block.headed is not None), None)


def _block_start_states(
    blocks: list[_BlockSummary],
) -> Iterator[tuple[str, int, int, bool, bool]]:
    """Yield the initial state of each block in a file as a ``_BLOCK_START_SCHEMA`` row."""
    header_block = _first_non_empty_block(blocks)
    in_quotes = False
    for block in blocks:
        yield block.file, block.start, block.length, in_quotes, block is header_block
        in_quotes = (in_quotes and not block.resets) != block.opens
    if in_quotes:
        raise ExportError(f"a quote is never closed in {blocks[0].file}")


def _assemble_records(
    lines_df: DataFrame, file_blocks: list[list[_BlockSummary]]
) -> DataFrame:
    """Assemble lines into records and return their ``text``, excluding headers."""
    start_states = [
        state for blocks in file_blocks for state in _block_start_states(blocks)
    ]
    if all(blocks[0].file.endswith(".gz") for blocks in file_blocks):
        return _assemble_whole_file_records(lines_df)

    fragments_df = _build_record_fragments(
        lines_df,
        create_small_df(lines_df.sparkSession, start_states, _BLOCK_START_SCHEMA),
    )
    if not any(starts_in_quotes for *_, starts_in_quotes, _ in start_states):
        return fragments_df.select("text")

    is_complete = (col("piece") > 0) & ~col("ends_open")
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    merged_df = (
        fragments_df.filter(~is_complete)
        .withColumn("record", count_if(col("piece") > 0).over(file_window))
        .groupBy("file", "record")
        .agg(_concat_lines("block"))
    )
    return (
        fragments_df.filter(is_complete).select("text").union(merged_df.select("text"))
    )


def _assemble_whole_file_records(lines_df: DataFrame) -> DataFrame:
    """Assemble records without a shuffle and return their ``text``, excluding headers.

    All lines of a file must reach the same task in order.
    """

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_buffer, last_header_file = [], None
        for batch in batches:
            records = []
            for file, text, is_non_empty, opens_quote, resets_state in zip(
                *batch.to_pydict().values()
            ):
                ends_in_quotes = (bool(line_buffer) and not resets_state) != opens_quote
                if line_buffer or is_non_empty:
                    line_buffer.append(text)
                if line_buffer and not ends_in_quotes:
                    if file == last_header_file:
                        records.append(b"\n".join(line_buffer))
                    line_buffer, last_header_file = [], file
            yield pa.record_batch([pa.array(records, pa.binary())], ["text"])

    binary_lines_df = lines_df.select(
        "file", col("text").cast("binary"), "filled", "opens", "resets"
    )
    return binary_lines_df.mapInArrow(join_lines, "text binary").select(
        col("text").cast("string")
    )


def _build_record_fragments(
    lines_df: DataFrame, start_states_df: DataFrame
) -> DataFrame:
    """Group each block's lines into fragments. Piece 0 continues the previous block's record.

    The join, windows and aggregation share one shuffle. Spark sizes input splits by the number of
    available cores. If that changes between the two scans, the blocks no longer match. The left
    join then fails the job, whereas an inner join would silently drop lines.
    """
    starts_in_quotes = coalesce(
        "starts_open", _raise_error("the scans cut different blocks from ", "file")
    )
    running_window = (
        Window.partitionBy(_BLOCK_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)

    # From the last reset onward, each line flagged ``opens`` toggles the quote state.
    open_count_at_reset = F.max(when(col("resets"), col("opened"))).over(
        preceding_window
    )
    toggle_count = col("opened") - coalesce(
        open_count_at_reset, -starts_in_quotes.cast("int")
    )
    ends_in_quotes = _ends_in_quotes(col("continues"), col("opens"), col("resets"))
    return (
        lines_df.join(start_states_df, _BLOCK_KEY, "left")
        .withColumn("opened", count_if("opens").over(preceding_window))
        .withColumn("continues", toggle_count % 2 == 1)
        .filter("filled or continues")
        .withColumn("piece", count_if(~col("continues")).over(running_window))
        .filter("not (has_header and piece = 1)")
        .groupBy(*_BLOCK_KEY, "piece")
        .agg(_concat_lines("line"), max_by(ends_in_quotes, "line").alias("ends_open"))
    )


def _ends_in_quotes(
    starts_in_quotes: Column, opens_quote: Column, resets_state: Column
) -> Column:
    return (starts_in_quotes & ~resets_state) != opens_quote


def _concat_lines(sort_col: str) -> Column:
    """Return an aggregate that concatenates a record's lines in ``sort_col`` order."""
    sorted_lines = sort_array(collect_list(struct(sort_col, "text")))
    return array_join(sorted_lines["text"], "\n").alias("text")


def _split_line(line: Column) -> Column:
    return csv_text.split_fields(_strip_trailing_cr(line))


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, F.length(text) - 1)).otherwise(text)


def _raise_error(message: str, detail_col: str) -> Column:
    return raise_error(concat(lit(message), detail_col))
