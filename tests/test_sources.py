"""Tests for reading and loading exports in every format, and for the store's append-only tables."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cashward import (
    import_text,
    load_ledger,
    open_export,
    open_loaded,
    open_tables,
    stream_export,
)
from cashward.operators.fiscal import get_cash_basis_years
from cashward.plans.sizing import SMALL_INPUT_BYTES
from cashward.sources.claims import ReuseError
from cashward.sources.exports import export_path
from cashward.sources.run_table import RunTable
from cashward.sources.schemas import LAYOUTS, TABLES, SchemaError, get_layouts
from cashward.sources.text import write_text
from tests.support.books import Books
from tests.support.compare import collect_row_counts
from tests.support.example import example_books

# Synthetic strings that exercise parser edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    '""',
    'say "a,b"',
    "\\",
    '\\"',
    "  padded\t",
    "a\nb",
    "a\rb",
    "a\r\nb\r\n",
    "\n",
    "\r",
    "#1",
    "a\x00b",
    "﻿請求書 📦",
    "long " * 20_000,
]


@pytest.fixture
def awkward_dir(tmp_path):
    books = Books()
    for row_id, text in enumerate(EDGE_CASE_TEXTS):
        common_fields = {
            "book_id": 1,
            "doc_number": text,
            "notes": text,
            "dist_date": "1500-02-28",
        }
        item = {"item_id": 2**63 - 1 - row_id, "amount": "-9999999999999999.99"}
        books.add("items", side="AR", **common_fields, **item, is_open=True)
        books.add("items", side="AP", **common_fields, **item, paid="0.00")
        books.add(
            "gl_lines",
            **common_fields,
            line_id=row_id,
            created_at="2021-03-14 02:30:00.123456",
        )
    return books.write(tmp_path)


def _convert_exports(spark, data_dir, table, file_format):
    for layout in get_layouts(table):
        df = spark.read.parquet(export_path(data_dir, layout, "parquet"))
        path = export_path(data_dir, layout, file_format)
        if file_format == "orc":
            df.write.orc(path)
        else:
            write_text(df, path, file_format)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
@pytest.mark.parametrize("table", ["items", "gl_lines"])
def test_edge_case_values_round_trip(spark, awkward_dir, file_format, table):
    _convert_exports(spark, awkward_dir, table, file_format)
    converted_df = open_export(spark, awkward_dir, file_format).table(table)
    original_df = open_export(spark, awkward_dir).table(table)
    assert converted_df.dtypes == original_df.dtypes
    assert collect_row_counts(converted_df) == collect_row_counts(original_df)


def _json_receipt(**overrides) -> str:
    return json.dumps(
        dict.fromkeys(LAYOUTS["cashrcpt"].schema.names) | {"book_id": 1} | overrides
    )


def _write_malformed_records(data_dir: Path, file_format: str) -> None:
    # One valid receipt followed by five deliberately malformed records.
    header = ",".join(LAYOUTS["cashrcpt"].schema.fieldNames())
    records = {
        "csv": [
            header,
            "1,1,,2020-01-31,,,5.00,",
            "1,2,,2020-02-31,,,5.00,",
            "1,3,,2020-01-31,,,5.001,",
            "1,,,2020-01-31,,,5.00,",
            "1,5,,2020-01-31,,,five,",
            "1,6",
        ],
        "json": [
            _json_receipt(cashrcpt_id=1, cashrcpt_amount=5.00, extra=[]),
            _json_receipt(cashrcpt_id=2, cashrcpt_distdate="2020-02-31"),
            _json_receipt(cashrcpt_id=3, cashrcpt_amount=5.001),
            _json_receipt(),
            _json_receipt(cashrcpt_id=5, cashrcpt_amount="five"),
            '{"book_id": 1, "cashr',
        ],
    }
    (data_dir / f"cashrcpt.{file_format}").write_text(
        "\n".join(records[file_format]) + "\n"
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_import_quarantines_malformed_records(
    spark, tmp_path, output, file_format, caplog
):
    _write_malformed_records(tmp_path, file_format)
    imported = import_text(spark, str(tmp_path), "receipts", file_format, output)
    assert collect_row_counts(imported.rows, "receipt_id", "amount") == Counter(
        [(1, 5)]
    )
    rejects = imported.rejects.collect()
    assert Counter(reject.fault for reject in rejects) == {
        "it does not parse as the declared columns": 3,
        "cashrcpt_amount has too many digits": 1,
        "cashrcpt_id is empty": 1,
    }
    assert all(
        reject.record and reject.file.endswith(file_format) for reject in rejects
    )
    assert "5 records" in caplog.text


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_reimport_rejects_modified_file_of_same_size(
    spark, tmp_path, output, file_format
):
    _write_malformed_records(tmp_path, file_format)
    expected = collect_row_counts(
        import_text(spark, str(tmp_path), "receipts", file_format, output).rows
    )
    assert (
        collect_row_counts(
            import_text(spark, str(tmp_path), "receipts", file_format, output).rows
        )
        == expected
    )
    export_file = tmp_path / f"cashrcpt.{file_format}"
    export_file.write_bytes(export_file.read_bytes().replace(b"5", b"6"))
    with pytest.raises(ReuseError, match="another export of receipts"):
        import_text(spark, str(tmp_path), "receipts", file_format, output)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_direct_read_fails_on_malformed_record(spark, tmp_path, file_format):
    _write_malformed_records(tmp_path, file_format)
    with pytest.raises(PySparkException, match="Faulty record"):
        open_export(spark, str(tmp_path), file_format).receipts.collect()


def test_misnamed_and_mistyped_json_fields_are_rejected(spark, tmp_path, output):
    # All records except the last are deliberately malformed.
    records = [
        _json_receipt(cashrcpt_id=1, cashrcpt_amount=5).replace("_amount", "amount"),
        _json_receipt(cashrcpt_id=2, cashrcpt_docnumber={"number": "7"}),
        _json_receipt(cashrcpt_id=3, cashrcpt_docnumber=["7"]),
        _json_receipt(cashrcpt_id=4, cashrcpt_docnumber=7.10),
        _json_receipt(cashrcpt_id=5, cashrcpt_docnumber='{"number":"7"}'),
    ]
    (tmp_path / "cashrcpt.json").write_text("\n".join(records))
    imported = import_text(spark, str(tmp_path), "receipts", "json", output)
    assert collect_row_counts(imported.rows, "receipt_id") == {(5,): 1}
    assert collect_row_counts(imported.rejects, "fault") == {
        ("cashrcpt_amount is missing",): 1,
        ("cashrcpt_docnumber is not text",): 3,
    }


def test_csv_with_crlf_line_endings_raises_descriptive_error(spark, tmp_path, output):
    header = ",".join(LAYOUTS["cashrcpt"].schema.names)
    (tmp_path / "cashrcpt.csv").write_bytes(
        f"{header}\r\n1,1,,2020-01-31,,,5.00,\r\n".encode()
    )
    with pytest.raises(SchemaError, match="CR LF"):
        import_text(spark, str(tmp_path), "receipts", "csv", output)


@pytest.mark.parametrize(
    ("table", "file_format"), [("items", "csv"), ("applications", "json")]
)
def test_import_preserves_all_rows_of_messy_table(
    spark, messy, tmp_path, output, table, file_format
):
    data_dir = messy.write(tmp_path)
    _convert_exports(spark, data_dir, table, file_format)
    imported = import_text(spark, data_dir, table, file_format, output)
    assert collect_row_counts(imported.rows) == collect_row_counts(
        open_export(spark, data_dir).table(table)
    )


def test_missing_or_mistyped_column_fails_schema_validation(spark, tmp_path, output):
    books = example_books(1)
    data_dir = books.write(tmp_path)
    items = books.exported(LAYOUTS["aropen"]).drop_columns(
        ["aropen_paid", "aropen_open"]
    )
    items = items.append_column("aropen_open", pa.array(["t"] * len(items)))
    pq.write_table(items, tmp_path / "aropen.parquet")
    expected_error = "aropen_paid is missing; column aropen_open is string, not boolean"
    with pytest.raises(SchemaError, match=expected_error):
        load_ledger(open_export(spark, data_dir), output)
    assert not Path(output).exists()
    with pytest.raises(SchemaError, match=expected_error):
        stream_export(spark, data_dir, "items")
    with pytest.raises(SchemaError, match="metric is missing"):
        open_export(spark, output).table("settings")


def test_open_tables_ignores_extra_columns(spark, messy_dir):
    def read_table(name):
        df = spark.read.parquet(f"{messy_dir}/{name}.parquet")
        return df.selectExpr("*", "'EUR' AS currency")

    assert collect_row_counts(
        open_tables(spark, read_table).items
    ) == collect_row_counts(open_export(spark, messy_dir).items)


def test_reads_export_partitioned_by_book(spark, messy_dir, tmp_path):
    years_df = spark.read.parquet(f"{messy_dir}/yearperiod.parquet").filter(
        "book_id < 3"
    )
    years_df.write.partitionBy("book_id").parquet(str(tmp_path / "yearperiod.parquet"))
    expected_df = open_export(spark, messy_dir).for_books(range(3)).years
    from_files = open_export(spark, str(tmp_path))
    from_tables = open_tables(
        spark, lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")
    )
    for ledger in (from_files, from_tables):
        assert ledger.years.dtypes == expected_df.dtypes
        assert collect_row_counts(ledger.years) == collect_row_counts(expected_df)


def test_loaded_ledger_is_deduplicated_and_queryable(spark, messy_dir, output):
    ledger = open_export(spark, messy_dir)
    load_ledger(ledger, output, ["items", "receipts", "gl_lines"])
    load_ledger(ledger, output)
    loaded = open_loaded(spark, output)
    for table in TABLES:
        assert collect_row_counts(loaded.table(table)) == Counter(
            set(collect_row_counts(ledger.table(table)))
        )
    assert collect_row_counts(get_cash_basis_years(loaded)) == collect_row_counts(
        get_cash_basis_years(ledger)
    )


def test_loaded_files_are_range_partitioned_by_book(spark, messy_dir, output):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = load_ledger(
        open_export(session, messy_dir), output, ["gl_lines"]
    ).gl_lines
    book_ids_per_file = sorted(
        pq.read_table(file)["book_id"].to_pylist() for file in lines_df.inputFiles()
    )
    assert len(book_ids_per_file) > 1
    assert sum(book_ids_per_file, []) == sorted(sum(book_ids_per_file, []))


def test_part_without_commit_marker_is_ignored_and_rewritten(spark, output):
    table = RunTable(spark, output)
    table.append_once("monday", lambda: spark.range(2))
    uncommitted_dir = Path(output, "0000000002", "aborted-tuesday")
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [99], "version": [2]}), uncommitted_dir / "part-0.parquet"
    )
    assert table.read().count() == 2

    table.append_once("tuesday", lambda: spark.range(5, 6))
    table.append_once("monday", lambda: spark.range(50))
    assert sorted(collect_row_counts(RunTable(spark, output).read())) == [
        (0, 1),
        (1, 1),
        (5, 2),
    ]


def test_attempt_finishing_after_its_retry_adds_no_duplicates(spark, output):
    table = RunTable(spark, output)
    table.append_once("monday", lambda: spark.range(2))
    table.read().write.parquet(f"{output}/0000000001/straggler-monday")
    assert table.read().count() == 2


@pytest.mark.parametrize("run_id", ["", "../up", "a/b", "_hidden", "a*"])
def test_run_ids_must_be_path_safe(spark, output, run_id):
    with pytest.raises(ValueError, match="run id"):
        RunTable(spark, output).append_once(run_id, lambda: spark.range(1))
