"""Tests for loading a directory of CSV exports. All malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest
from pyspark.sql.types import StructType

from ordermart.functions.csv_text import NULL_TOKENS
from ordermart.plans.load import load_raw, load_totals
from ordermart.session import session_settings
from ordermart.sources.csv_records import ExportError
from ordermart.sources.exports import ExportReader, find_exports
from tests.rows import to_multiset

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SCHEMA = "id bigint, zip string, note string"
EXPECTED_ERRORS = {
    "1,a": "unreadable record",
    "1,a,b,c": "unreadable record",
    "one,a,b": "id is no bigint",
    "1.5,a,b": "id is no bigint",
    '1,"a"x,b': "unreadable record",
    '1,"a,b': "a quote is never closed",
    '1,"a\nb"x,c': "a quote is never closed",
    "   ": "unreadable record",
}
SELLERS_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


@pytest.fixture(params=[1, 25], ids=["one block", "many blocks"])
def read(request, spark, tmp_path):
    """Yield a CSV text reader, parametrized to use one or many input splits."""

    def read_csv_text(text: str, schema: str | None = SCHEMA):
        path = tmp_path / "export [1].csv"
        path.write_bytes(text.encode())
        spark.conf.set(MAX_PARTITION_BYTES_KEY, len(text.encode()) // request.param + 1)
        return ExportReader().read(
            spark, str(path), schema and StructType.fromDDL(schema)
        )

    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "1"}):
        yield read_csv_text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("line_breaks", [["\n", "\r\n", "\r", "\n\n"], []])
def test_csv_round_trip_preserves_arbitrary_text(read, tmp_path, line_end, line_breaks):
    rng = Random(7)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        " ",
        "\t",
        "é",
        "📦",
        "#",
        "\0",
        "word",
        *line_breaks,
    ]
    notes = ("".join(rng.choices(tokens, k=rng.choice([1, 5, 400]))) for _ in range(60))
    rows = [(index % 50, "01037", note) for index, note in enumerate(notes)]
    with open(tmp_path / "written", "w+", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "zip", "note"), *rows, rows[0]]
        )
        file.seek(0)
        loaded_df = read("﻿" + file.read())
    assert sorted(to_multiset(loaded_df).elements()) == sorted([*rows, rows[0]])


@pytest.mark.parametrize("quoted", ["b", "b\nc", "b\r\nc"])
@pytest.mark.parametrize("first_end, second_end", [("\n", "\r\n"), ("\r\n", "\n")])
def test_reads_mixed_line_endings_within_file(read, quoted, first_end, second_end):
    loaded_df = read(
        f'id,zip,note{first_end}1,"{quoted}",SP{second_end}2,a,NA{second_end}3,a,"x"\r\n'
    )
    assert set(to_multiset(loaded_df)) == {
        (1, quoted, "SP"),
        (2, "a", None),
        (3, "a", "x"),
    }


@pytest.mark.parametrize(
    "spanning", [[], ['"a\n"', '"\n,""\n"', '"x\n\ntv 32"', '"a\r\nb,"']]
)
def test_quote_in_unquoted_field_is_literal(read, spanning):
    rng = Random(3)
    fields = ['tv 32" wide', 'tv 32"', 'a""', "plain", '"a,b"', '""""', *spanning]
    text = "".join(
        f"{n},{rng.choice(fields)},{rng.choice(fields)}\n" for n in range(150)
    )
    expected = [
        (int(n), *rest) for n, *rest in csv.reader(io.StringIO(text, newline=""))
    ]
    assert sorted(to_multiset(read(f"id,zip,note\n{text}")).elements()) == expected


def test_keeps_record_identical_to_header(read):
    loaded_df = read("\n\r\n\n\na,b\na,b\nc,d\n", "a string, b string")
    assert to_multiset(loaded_df) == {("a", "b"): 1, ("c", "d"): 1}


def test_reads_mixed_line_endings_across_files(warehouse, tmp_path):
    (tmp_path / "raw_sellers.csv").mkdir()
    for name, line_end in {"1": "\n", "2": "\r\n"}.items():
        text = f"{SELLERS_HEADER}s{name},01037,x,AA\n".replace("\n", line_end)
        (tmp_path / "raw_sellers.csv" / name).write_bytes(text.encode())
    load_raw(warehouse, str(tmp_path))
    assert to_multiset(warehouse.raw("raw_sellers").read(), "seller_state") == {
        ("AA",): 2
    }


def test_only_exact_null_tokens_are_parsed_as_null(read):
    null_records = "".join(
        f'{token},"{token}",{token}\n' for token in ("", *NULL_TOKENS)
    )
    loaded_df = read(f'\n"id",zip,note\n{null_records}\n+7, NA,na')
    assert to_multiset(loaded_df) == {
        (None, None, None): len(NULL_TOKENS) + 1,
        (7, " NA", "na"): 1,
    }


@pytest.mark.parametrize(
    "header", ["zip,id,note", "ID,zip,note", "id,zip", "id,zip,note,x", ""]
)
def test_rejects_mismatched_header(read, header):
    with pytest.raises(ExportError, match="header"):
        read(f"{header}\n")


@pytest.mark.parametrize("record", EXPECTED_ERRORS)
@pytest.mark.parametrize("sound", ["2,a,b", '2,a,"b\nc"'])
def test_malformed_record_fails_load(read, record, sound):
    with pytest.raises(Exception, match=EXPECTED_ERRORS[record]):
        read(f"id,zip,note\n{sound}\n{record}\n").collect()


@pytest.mark.usefixtures("many_partitions")
def test_multiline_records_need_one_extra_scan_and_one_shuffle(read, spark, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        loaded_df = read("id,zip,note\n" + '1,a,"x\ny\nz"\n' * 99)
        loaded_df.explain()
        assert to_multiset(loaded_df) == {(1, "a", "x\ny\nz"): 99}
    plan = capsys.readouterr().out
    plan_above_scan, *scans = plan.split("FileScan text")
    assert len(scans) == 1 and plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_gzipped_part_files_without_shuffle(spark, tmp_path, capsys, line_end):
    rng = Random(9)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "\nid,zip,note\n",
        "\n1,a,b\n",
        "📦",
        "word",
    ]
    rows = [(n, "01037", "".join(rng.choices(tokens, k=1 + n % 9))) for n in range(90)]
    for index, part_rows in enumerate([rows[:50], [], rows[40:]]):
        with gzip.open(
            tmp_path / f"{index}.csv.gz", "wt", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [(), ("id", "zip", "note"), *part_rows]
            )
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with session_settings(spark, settings):
        loaded_df = ExportReader().read(
            spark, str(tmp_path), StructType.fromDDL(SCHEMA)
        )
        loaded_df.explain()
        assert sorted(to_multiset(loaded_df).elements()) == sorted(rows + rows[40:50])
    assert "Exchange" not in capsys.readouterr().out


def test_load_fails_if_input_splits_change_between_scans(read, spark):
    loaded_df = read("id,zip,note\n" + '1,a,"x\ny"\n' * 99)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, 300)
    with pytest.raises(Exception, match="the scans cut different blocks"):
        loaded_df.collect()


def test_types_are_inferred_from_all_rows(read):
    loaded_df = read(
        "whole,gaps,mixed,a.b,void\n1,1,1,x,\n2,NA,2.5e1,2,\n", schema=None
    )
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert set(to_multiset(loaded_df)) == {
        (1, 1.0, 1.0, "x", None),
        (2, None, 25.0, "2", None),
    }


def test_find_exports_maps_csv_files_to_tables(spark, tmp_path):
    for name in [
        "a_dataset_dataset.csv",
        "b.csv_old.csv",
        "shop_orders.csv",
        "C.CSV",
        "d.csv.bak",
    ]:
        (tmp_path / name).touch()
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "e.csv").touch()
    exports = find_exports(spark, str(tmp_path), {"shop_orders": "raw_orders"})
    assert set(exports) == {"a", "b_old", "raw_orders"}

    (tmp_path / "a.csv").touch()
    with pytest.raises(ExportError, match="would both replace a"):
        find_exports(spark, str(tmp_path))


def test_inexact_match_to_declared_table_requires_alias(spark, tmp_path):
    (tmp_path / "Raw-Orders_dataset.csv").touch()
    with pytest.raises(ExportError, match="not named exactly like raw_orders"):
        find_exports(spark, str(tmp_path))
    assert set(find_exports(spark, str(tmp_path), {"raw_orders": "raw_orders"})) == {
        "raw_orders"
    }


def test_empty_directory_returns_empty_report(warehouse, tmp_path):
    assert load_raw(warehouse, str(tmp_path)) == []
    assert load_totals(warehouse, []).isEmpty()
    with pytest.raises(FileNotFoundError):
        load_raw(warehouse, str(tmp_path / "mistyped"))


def test_reload_overwrites_rows_and_preserves_table_definition(
    spark, warehouse, tmp_path
):
    export_path = tmp_path / "raw_sellers_dataset.csv"
    table = warehouse.raw("raw_sellers")
    export_path.write_text(SELLERS_HEADER + "s1,01037,x,AA\ns2,01038,y,BB\n")
    assert load_raw(warehouse, str(tmp_path)) == [("raw_sellers", "create", 2)]
    spark.sql(f"COMMENT ON TABLE {table.identifier} IS 'ours'")
    spark.sql(
        f"CREATE VIEW {warehouse.staging('v')} AS SELECT * FROM {table.identifier}"
    )

    export_path.write_text(SELLERS_HEADER + "s3,00001,z,CC\n")
    for _ in range(2):
        assert load_raw(warehouse, str(tmp_path)) == [("raw_sellers", "reload", 1)]
    export_path.write_text(SELLERS_HEADER + "s4,00001,z,CC\ns5,too short\n")
    with pytest.raises(Exception, match="unreadable record: s5"):
        load_raw(warehouse, str(tmp_path))

    assert to_multiset(spark.table(warehouse.staging("v"))) == {
        ("s3", "00001", "z", "CC"): 1
    }
    assert spark.catalog.getTable(table.identifier).description == "ours"


def test_load_totals_count_rows_nulls_and_characters(warehouse, tmp_path):
    (tmp_path / "returns.csv").write_text("units,why.not\n1,é📦\n2,NA\n", "utf-8")
    assert set(
        to_multiset(load_totals(warehouse, load_raw(warehouse, str(tmp_path))))
    ) == {
        ("returns", "units", "create", 2, 0, None),
        ("returns", "why.not", "create", 2, 1, 2),
    }


def test_header_mismatch_in_one_export_aborts_entire_load(warehouse, tmp_path):
    (tmp_path / "raw_sellers.csv").write_text(SELLERS_HEADER + "s1,01037,x,AA\n")
    (tmp_path / "raw_orders.csv").write_text("order_id\no1\n")
    with pytest.raises(ExportError, match="raw_orders.csv"):
        load_raw(warehouse, str(tmp_path))
    assert not warehouse.raw("raw_sellers").exists()


def test_export_truncated_in_quoted_field_aborts_entire_load(warehouse, tmp_path):
    (tmp_path / "raw_sellers.csv").write_text(SELLERS_HEADER + "s1,01037,x,AA\n")
    (tmp_path / "returns.csv").write_text('units,why\n1,"too\nlate"\n2,"bro')
    with pytest.raises(ExportError, match="never closed in .*returns.csv"):
        load_raw(warehouse, str(tmp_path))
    assert not warehouse.raw("raw_sellers").exists()


def test_ignores_empty_part_files(warehouse, tmp_path):
    parts_dir = tmp_path / "raw_sellers.csv"
    parts_dir.mkdir()
    for name, text in {
        "1": "",
        "2": "\n\r\n",
        "3": SELLERS_HEADER + 's1,01037,"a\nb",AA\n',
    }.items():
        (parts_dir / name).write_bytes(text.encode())
    assert load_raw(warehouse, str(tmp_path))[0].row_count == 1


def test_inferred_schema_is_enforced_after_first_load(warehouse, tmp_path):
    (tmp_path / "returns.csv").write_text("units\n1\n")
    load_raw(warehouse, str(tmp_path))
    (tmp_path / "returns.csv").write_text("units\nmany\n")
    with pytest.raises(Exception, match="units is no bigint: many"):
        load_raw(warehouse, str(tmp_path))


def test_validates_header_of_every_part_file(warehouse, tmp_path):
    parts_dir = tmp_path / "raw_sellers.csv"
    parts_dir.mkdir()
    (parts_dir / "1").write_text(SELLERS_HEADER + 's1,01037,"a\nlonger name",AA\n')
    (parts_dir / "2").write_text(SELLERS_HEADER + "s2,01037,b,AA\n")
    assert load_raw(warehouse, str(tmp_path))[0].row_count == 2

    reordered_header = "seller_id,seller_zip_code_prefix,seller_state,seller_city\n"
    (parts_dir / "3").write_text(reordered_header + "s3,1,A,c\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_raw(warehouse, str(tmp_path))
