"""Input fingerprints distinguish a corrected export from a retry with unchanged input."""

from __future__ import annotations

import os
import re
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cashward import open_export, open_tables
from cashward.functions.digests import ROWS_DIGEST, row_hashes
from cashward.jobs import queries
from cashward.sources.claims import ChangedInputError
from cashward.sources.fingerprints import content_fingerprints, listing_fingerprint
from cashward.sources.schemas import LAYOUTS
from tests.support.books import Books
from tests.support.compare import collect_row_counts
from tests.support.example import AR, REVENUE, Y2017, Y2018, example_books


def _write_uncompressed(books: Books, directory: Path, table_name: str) -> Path:
    """Write a table as uncompressed Parquet so that changing a value preserves the file size."""
    path = directory / f"{table_name}.parquet"
    pq.write_table(
        books.exported(LAYOUTS[table_name]),
        path,
        compression="none",
        use_dictionary=False,
    )
    return path


def _modify_in_place(
    books: Books, directory: Path, table_name: str, keep_time: bool = True
) -> None:
    original_stat = (directory / f"{table_name}.parquet").stat()
    path = _write_uncompressed(books, directory, table_name)
    assert path.stat().st_size == original_stat.st_size
    if keep_time:
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _list_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_content_fingerprint_depends_on_rows_but_not_row_order(spark):
    variants = {
        "given": "(1, NULL), (2, 3)",
        "reordered": "(2, 3), (1, NULL)",
        "moved_to_the_null": "(NULL, 1), (2, 3)",
        "exchanged_in_a_row": "(1, NULL), (3, 2)",
        "exchanged_in_a_column": "(2, NULL), (1, 3)",
        "twice_more": "(1, NULL), (2, 3), (2, 3), (2, 3)",
    }
    tables = {name: spark.sql(f"VALUES {rows}") for name, rows in variants.items()}
    fingerprints = content_fingerprints(
        tables | {"empty": tables["given"].filter("false")}
    )
    assert fingerprints.pop("reordered") == fingerprints["given"]
    assert len(set(fingerprints.values())) == 6


def test_digest_does_not_widen_exported_decimals(spark, capsys):
    df = spark.range(10).selectExpr("CAST(id AS DECIMAL(18, 2)) AS amount")
    df.selectExpr(*row_hashes(df)).selectExpr(ROWS_DIGEST).explain("extended")
    assert set(re.findall(r"decimal\((\d+)", capsys.readouterr().out)) == {"18"}


def test_decimal_fingerprint_depends_on_value_not_precision(spark):
    def make_amounts_df(last_value: str, precision: int):
        values = f"explode(array('-1.25', NULL, {last_value})) AS amount"
        return spark.sql(f"SELECT {values}").selectExpr(
            f"CAST(amount AS DECIMAL({precision}, 2))"
        )

    tables = {
        f"digits_{precision}": make_amounts_df("'7'", precision)
        for precision in (10, 18, 38)
    }
    tables |= {
        "huge": make_amounts_df("'1e20'", 38),
        "huger": make_amounts_df("'2e20'", 38),
    }
    fingerprints = content_fingerprints(
        tables | {"missing": make_amounts_df("NULL", 38)}
    )
    assert (
        fingerprints["digits_10"]
        == fingerprints["digits_18"]
        == fingerprints["digits_38"]
    )
    assert len(set(fingerprints.values())) == 4


def test_listing_fingerprint_ignores_location_and_falls_back_to_content(
    spark, tmp_path
):
    books = example_books(1)
    before_move = listing_fingerprint(
        open_export(spark, books.write(tmp_path / "here")).items
    )
    moved_dir = str(shutil.move(tmp_path / "here", tmp_path / "over there"))
    assert listing_fingerprint(open_export(spark, moved_dir).items) == before_move

    def fingerprint_in_memory_table() -> str:
        years_df = spark.createDataFrame(books.exported(LAYOUTS["yearperiod"]))
        return listing_fingerprint(open_tables(spark, lambda name: years_df).years)

    original_fingerprint = fingerprint_in_memory_table()
    assert fingerprint_in_memory_table() == original_fingerprint
    books.tables["years"][0].is_closed = True
    assert fingerprint_in_memory_table() != original_fingerprint


def test_load_rejects_changed_content_with_same_file_size_and_mtime(
    spark, tmp_path, output
):
    books = example_books(1)
    export_dir = tmp_path / "export"
    data_dir = books.write(export_dir)
    _write_uncompressed(books, export_dir, "aropen")
    totals = collect_row_counts(queries.read_ledger(spark, data_dir, output))
    files_before = _list_files(output)
    books.tables["items"].reverse()
    assert (
        collect_row_counts(
            queries.read_ledger(spark, books.write(tmp_path / "again"), output)
        )
        == totals
    )
    books.tables["items"].reverse()

    for item_id, delta in ((2, 7), (3, -7)):
        books.find("items", side="AR", item_id=item_id)[0].amount += delta
    _modify_in_place(books, export_dir, "aropen")
    with pytest.raises(
        ChangedInputError, match="another export of aropen;"
    ) as exc_info:
        queries.read_ledger(spark, data_dir, output)
    assert (exc_info.value.tables, _list_files(output)) == (["aropen"], files_before)

    for _ in range(2):
        impact_df = queries.apply_corrected_export(spark, data_dir, output, "fix")
        assert impact_df.count() == 8
        assert sorted(
            collect_row_counts(impact_df.filter("difference != 0").drop("book_id"))
        ) == [
            (Y2017, "AR_OPEN", 440, 447, 7),
            (Y2018, "AR_OPEN", Decimal("1164.50"), Decimal("1157.50"), -7),
        ]


def test_changed_staged_lines_require_new_run_id(spark, tmp_path, output):
    books = example_books(1)
    for line_id, (account_id, amount) in enumerate([(AR, 5), (REVENUE, -4)]):
        line = {"line_id": line_id, "account_id": account_id, "amount": amount}
        books.add("staged_lines", book_id=1, sequence=8, **line)
    data_dir = books.write(tmp_path)
    _write_uncompressed(books, tmp_path, "glseries")
    for _ in range(2):
        assert (
            queries.post_journal(spark, data_dir, output, "a").first().status
            == "UNBALANCED"
        )

    books.tables["staged_lines"][0].amount = Decimal(4)
    _modify_in_place(books, tmp_path, "glseries")
    with pytest.raises(ChangedInputError, match="glseries; use a new run id"):
        queries.post_journal(spark, data_dir, output, "a")
    assert queries.post_journal(spark, data_dir, output, "b").first().status == "POSTED"


def test_close_on_export_detects_rewritten_files(spark, tmp_path, output):
    books, years = example_books(1), [(1, Y2018)]
    data_dir = books.write(tmp_path)
    for table_name in ("aropen", "yearperiod"):
        _write_uncompressed(books, tmp_path, table_name)
    queries.close_year(spark, data_dir, output, "a", years)

    books.tables["items"][3].amount += 1
    _modify_in_place(books, tmp_path, "aropen", keep_time=False)
    with pytest.raises(ChangedInputError, match="items; use a new run id"):
        queries.close_year(spark, data_dir, output, "a", years)
    books.tables["years"][0].is_closed = True
    _modify_in_place(books, tmp_path, "yearperiod", keep_time=False)
    with pytest.raises(ChangedInputError, match="years; use a new folder"):
        queries.reopen_year(spark, data_dir, output, "b", years)
