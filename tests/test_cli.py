"""The CLI forwards its options to the command and saves or prints the result."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from cashward import LedgerStore, open_export
from cashward.cli import get_commands, main
from tests.support.compare import collect_row_counts
from tests.support.example import (
    AP,
    AR,
    EXPENSE,
    REVENUE,
    Y2018,
    add_series,
    example_books,
)


def test_single_year_job_persists_changes_and_saves_report(spark, tmp_path, output):
    books = example_books(1, 2)
    add_series(books, 1, 7, "CSHACC-2018-001")
    add_series(books, 2, 7, "CSHACC-2018-001")
    data_dir = books.write(tmp_path)
    report_dir = str(tmp_path / "report")
    options = [
        "--years",
        f"2:{Y2018}",
        "--output",
        output,
        "--run-id",
        "a",
        "--save",
        report_dir,
    ]
    main(["reverse_adjustment", data_dir, *options])
    assert collect_row_counts(spark.read.parquet(report_dir), "book_id") == {(2,): 2}
    assert (
        LedgerStore(open_export(spark, data_dir), output).ledger().gl_lines.count() == 6
    )


def test_reports_reflect_close_of_loaded_ledger(spark, tmp_path, output):
    loaded_dir = str(tmp_path / "loaded")
    main(["read_ledger", example_books(1).write(tmp_path), "--output", loaded_dir])
    main(
        [
            "close_year",
            loaded_dir,
            "--years",
            f"1:{Y2018}",
            "--output",
            output,
            "--run-id",
            "a",
        ]
    )

    def run_report(query: str, *options: str):
        report_dir = str(tmp_path / f"{query}{len(options)}")
        main([query, loaded_dir, "--save", report_dir, *options])
        return spark.read.parquet(report_dir)

    balances_df = run_report("cash_basis_trial_balance", "--store", output)
    adjustments = dict(
        balances_df.select("account_id", "adjustment_activity").collect()
    )
    assert adjustments == {AR: 644.5, REVENUE: -644.5, AP: -200, EXPENSE: 200}
    before_close = collect_row_counts(run_report("accrual_to_cash_income"))
    assert (
        before_close
        and collect_row_counts(run_report("accrual_to_cash_income", "--store", output))
        == before_close
    )
    assert set(
        collect_row_counts(
            run_report("year_entry_consistency", "--store", output), "finding"
        )
    ) == {("OK",)}
    assert set(collect_row_counts(run_report("ap_prior_year_settled"), "amount")) == {
        (670,)
    }


@pytest.mark.usefixtures("spark")
def test_prints_report_for_as_of_date(tmp_path, capsys):
    main(["open_item_aging", example_books(1).write(tmp_path), "--as-of", "2019-01-15"])
    assert "|AR|1|5|50.00|0.00|0.00|1599.50|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_output_option_requires_run_id(tmp_path, output, capsys):
    with pytest.raises(SystemExit):
        main(["close_year", str(tmp_path), "--output", output])
    assert "--run-id" in capsys.readouterr().err


def test_query_docs_match_command_docstrings():
    markdown = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", markdown, re.MULTILINE))
    assert documented == {name: query.__doc__ for name, query in get_commands().items()}
