"""Tests for parsing landed files stored as table rows. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql.functions import col, spark_partition_id, transform

from ordermart.functions import csv_text
from ordermart.sources.landed import ParsedExports, export_name, header_drift
from ordermart.sources.parquet import read_table
from ordermart.sources.schemas import RAW_SCHEMAS
from tests.rows import to_multiset, create_df, make_landed_file


def create_landed_files_df(spark, table_name: str, *contents: str):
    header = ",".join(RAW_SCHEMAS[table_name].names)
    texts = (content.replace("HEADER", header) for content in contents)
    rows = [
        make_landed_file(file_id, export_name(table_name), text)
        for file_id, text in enumerate(texts)
    ]
    return create_df(spark, "landed_files", rows)


def test_records_and_fields_match_stdlib_csv_reader(spark, odd_dir, medium_dir):
    parsed_col = transform(
        csv_text.split_records(col("content")), csv_text.split_fields
    )
    for data_dir in (odd_dir, medium_dir):
        files_df = read_table(spark, data_dir, "landed_files")
        for content, records in files_df.select("content", parsed_col).collect():
            buffer = io.StringIO(content.removeprefix("﻿"), newline="")
            assert records == [record for record in csv.reader(buffer) if record]


def test_long_field_is_not_truncated(spark):
    message = 'a "quoted", line\r\n' * 100_000
    content = 'HEADER\nr,o,5,,"' + message.replace('"', '""') + '",,'
    files_df = create_landed_files_df(spark, "raw_order_reviews", content)
    (row,) = ParsedExports.parse(files_df, "raw_order_reviews").good_records().collect()
    assert row.review_comment_message == message


@pytest.mark.usefixtures("many_partitions")
def test_large_file_is_parsed_across_partitions(spark):
    content = "HEADER\n" + "".join(f'r{n},o,5,,"two\nlines",,\n' for n in range(60_000))
    files_df = create_landed_files_df(spark, "raw_order_reviews", content)
    records_df = ParsedExports.parse(files_df, "raw_order_reviews").good_records()
    partition_sizes = [
        count for _, count in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == records_df.select("review_id").distinct().count()
        == 60_000
    )
    assert max(partition_sizes) < 20_000


def test_each_file_is_loaded_atomically(spark):
    valid_record = "o1,1,p,s,2018-03-05 12:00:00,1.5,NA"
    invalid_records = "o2,1,p,s,2018-02-30 10:00:00,1,1\no3,1,p,s,,free,1\no4,1"
    contents = [
        f"HEADER\r\n{valid_record}",
        f"HEADER\n{valid_record}\n{invalid_records}",
        "",
        "HEADER",
    ]
    files_df = create_landed_files_df(spark, "raw_order_items", *contents)
    parsed = ParsedExports.parse(files_df, "raw_order_items", ["shipping_limit_date"])

    expected_row = (0, "o1", 1, "p", "s", "2018-03-05 12:00:00", 1.5, None)
    assert to_multiset(parsed.whole_files()) == {expected_row: 1}
    assert set(to_multiset(parsed.verdicts())) == {
        (0, "loaded", 1, 0, 1),
        (1, "bad_records", 4, 3, 0),
        (2, "bad_header", None, None, 0),
        (3, "loaded", 0, 0, 0),
    }
    assert set(to_multiset(parsed.rejects())) == {
        (1, 2, "unreadable shipping_limit_date", "o2,1,p,s,2018-02-30 10:00:00,1,1"),
        (1, 3, "unreadable price", "o3,1,p,s,,free,1"),
        (1, 4, "wrong number of fields", "o4,1"),
        (2, 0, "bad_header", None),
    }


def test_header_drift_reports_missing_and_unexpected_columns(spark):
    name_col, english_col = RAW_SCHEMAS["raw_category_translation"].names
    contents = [
        "﻿\r\nHEADER",
        f'"{english_col}",{name_col}\n',
        f"{name_col} ,{english_col},x",
        "﻿\n",
    ]
    drift_df = header_drift(
        create_landed_files_df(spark, "raw_category_translation", *contents)
    )
    assert set(to_multiset(drift_df.drop("table_name"))) == {
        (0, "ok", "", ""),
        (1, "reordered", "", ""),
        (2, "mismatch", name_col, f"{name_col} ,x"),
        (3, "empty", f"{name_col},{english_col}", ""),
    }
