"""Tests that a large loaded ledger's layout avoids item shuffles and allows pruning by book."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pytest

from cashward import (
    load_ledger,
    open_export,
    open_loaded,
    refresh_loaded,
    reverse_adjustments,
)
from cashward.cli import get_commands
from cashward.jobs import refresh
from cashward.jobs.focus import prune_ledger
from cashward.operators.applications import with_item
from cashward.plans.scratch import materialize
from cashward.plans.sizing import LOOKUP_BUCKET_BYTES, ROWS_PER_TASK, SMALL_INPUT_BYTES
from cashward.sources import placement
from cashward.sources.loaded import INITIAL_LOAD, LoadedTable
from tests.support.books import Books
from tests.support.compare import collect_row_counts
from tests.support.example import Y2018, add_series, example_books


def _walk_plan(plan) -> Iterator:
    """Yield the operators of an executed physical plan, including those in AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def _get_executed_operators(df) -> list:
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def loaded_dir(spark_at_scale, messy_dir, tmp_path_factory) -> str:
    """Load the messy books, adding every third item, application and GL line via a refresh."""
    export = open_export(spark_at_scale, messy_dir)
    load_dir = str(tmp_path_factory.mktemp("loaded"))
    initial_export = export.replace(
        items=export.items.filter("item_id % 3 != 0"),
        applications=export.applications.filter("application_id % 3 != 0"),
        gl_lines=export.gl_lines.filter("line_id % 3 != 0"),
    )
    load_ledger(initial_export, load_dir)
    refresh_loaded(export, load_dir, "rest")
    return load_dir


@pytest.mark.parametrize(
    "query, joins", [("prior_year_applications", 2), ("ar_prior_year_settled", 1)]
)
def test_application_joins_do_not_shuffle_items(
    spark_at_scale, loaded_dir, query, joins
):
    item_sides = [
        [node.nodeName() for node in _walk_plan(join.right())]
        for join in _get_executed_operators(
            get_commands()[query](spark_at_scale, loaded_dir)
        )
        if re.fullmatch("SortMergeJoin|ShuffledHashJoin", join.nodeName())
        and "item_id" in join.rightKeys().toString()
    ]
    assert len(item_sides) == joins
    for node_names in item_sides:
        assert node_names[-1].startswith("Scan parquet")
        assert not any("Exchange" in name for name in node_names)


@pytest.mark.parametrize("source", ["NULL", "-1"])
def test_hot_item_key_does_not_skew_its_bucket(spark_at_scale, loaded_dir, source):
    applications_df = spark_at_scale.range(6000).selectExpr(
        "1L AS book_id",
        "'AR' AS side",
        "id AS application_id",
        "id AS target_item_id",
        f"if(id % 10 = 0, -id - 1000, {source}) AS source_item_id",
    )
    items_df = open_loaded(spark_at_scale, loaded_dir).items
    joined_df = with_item(materialize(applications_df), items_df, "source", "left")
    assert joined_df.filter("source_found").count() == (5400 if source == "-1" else 0)
    rows_per_partition = collect_row_counts(
        joined_df.selectExpr("spark_partition_id()")
    )
    assert (
        max(rows_per_partition.values())
        < 1.5 * 6000 / spark_at_scale.sparkContext.defaultParallelism
    )


def test_partitions_are_pruned_with_thousands_of_target_books(
    spark_at_scale, tmp_path, output
):
    books = example_books(1, 2999, 5000)
    for book_id in (1, 2999, *range(5000, 9000, 100)):
        add_series(books, book_id, 7, "CSHACC-2018-001")
    export = open_export(spark_at_scale, books.write(tmp_path))
    loaded_ledger = load_ledger(
        export, output, ["settings", "years", "periods", "gl_lines"]
    )
    targets_df = spark_at_scale.range(3000).selectExpr(
        "id AS book_id", f"{Y2018} AS year_id"
    )
    run = reverse_adjustments(loaded_ledger, targets_df, output, "a")
    assert collect_row_counts(run.lines, "book_id") == {(1,): 2, (2999,): 2}

    lines_df = prune_ledger(run.ledger, targets_df).gl_lines
    [scan] = [
        node
        for node in _get_executed_operators(lines_df)
        if "dynamicpruning" in node.simpleString(100)
    ]
    assert scan.metrics().apply("numPartitions").value() == 2
    assert collect_row_counts(lines_df, "book_id") == {(1,): 4, (2999,): 4}


def test_empty_tables_can_be_loaded_and_refreshed(spark_at_scale, tmp_path, output):
    tables = ["items", "applications"]
    load_ledger(
        open_export(spark_at_scale, Books().write(tmp_path / "none")), output, tables
    )
    assert open_loaded(spark_at_scale, output).items.isEmpty()
    new_export = open_export(spark_at_scale, example_books(1).write(tmp_path / "some"))
    refreshed = refresh_loaded(new_export, output, "a").ledger
    assert all(
        collect_row_counts(refreshed.table(name))
        == collect_row_counts(new_export.table(name))
        for name in tables
    )


@pytest.fixture
def lines_of_small_books(spark):
    """Return two lines for each of 16,384 books, spanning 256 buckets."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set(ROWS_PER_TASK, "1000")
    columns = ("id DIV 2 AS book_id", "id AS line_id", "DATE '2018-01-01' AS dist_date")
    return session.range(0, 32_768, 1, 8).selectExpr(*columns)


def test_small_books_share_partitions_that_can_still_be_pruned(
    lines_of_small_books, output
):
    session = lines_of_small_books.sparkSession
    table = LoadedTable(session, output, "gl_lines")
    table.write(INITIAL_LOAD, lines_of_small_books)
    assert len({file.parent for file in Path(output).rglob("*.parquet")}) == 8
    assert collect_row_counts(table.read([INITIAL_LOAD])) == collect_row_counts(
        lines_of_small_books
    )
    buckets = placement.get_book_buckets(session.sql("SELECT 5000 AS book_id"))
    pruned_df = table.read([INITIAL_LOAD], lambda: buckets)
    assert collect_row_counts(pruned_df, "book_id") == {
        (book_id,): 2 for book_id in range(4096, 6144)
    }


def test_only_unclustered_input_is_shuffled(lines_of_small_books):
    unclustered_df = lines_of_small_books.selectExpr(
        "line_id * 7 % 16384 book_id", "* EXCEPT (book_id)"
    )
    for lines_df, expected_shuffles in ((lines_of_small_books, 0), (unclustered_df, 1)):
        clustered_df = placement.cluster_by_book("gl_lines", lines_df)
        assert [
            node.nodeName() for node in _get_executed_operators(clustered_df)
        ].count("Exchange") == expected_shuffles
        assert (
            len(
                collect_row_counts(
                    clustered_df,
                    "spark_partition_id()",
                    placement.get_partition_column(clustered_df),
                )
            )
            == 8
        )
        assert collect_row_counts(
            clustered_df, *lines_df.columns
        ) == collect_row_counts(lines_df)


@pytest.mark.parametrize("rows_per_task, shuffles", [(1000, 0), (4000, 1)])
def test_book_ranges_skip_shuffle_when_large_enough_to_fill_files(
    spark, rows_per_task, shuffles
):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set(ROWS_PER_TASK, str(rows_per_task))
    # Each side has 32 partitions, each with four ranges of 512 book IDs spaced 16,384 apart.
    applications_df = session.range(0, 131_072, 1, 64).selectExpr(
        "id DIV 512 % 4 * 16384 + id DIV 2048 % 32 * 512 + id % 512 AS book_id",
        "if(id < 65536, 'AR', 'AP') AS side",
        "id AS application_id",
        *(
            f"DATE '2018-01-01' AS {date_column}"
            for date_column in ("dist_date", "post_date")
        ),
    )
    clustered_df = placement.cluster_by_book("applications", applications_df)
    assert [node.nodeName() for node in _get_executed_operators(clustered_df)].count(
        "Exchange"
    ) == shuffles
    assert collect_row_counts(
        clustered_df, *applications_df.columns
    ) == collect_row_counts(applications_df)


@pytest.mark.parametrize("table", ["receipts", "staged_lines"])
def test_clusters_and_deduplicates_in_one_shuffle(spark_at_scale, messy_dir, table):
    df = open_export(spark_at_scale, messy_dir).table(table)
    clustered_df = placement.cluster_by_book(table, df.union(df))
    assert [node.nodeName() for node in _get_executed_operators(clustered_df)].count(
        "Exchange"
    ) == 1
    assert collect_row_counts(clustered_df, *df.columns) == collect_row_counts(
        df.distinct()
    )


@pytest.fixture
def many_items(spark, tmp_path):
    """Return an export of 20,000 items that differ only by ID and so compress well on disk."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set(LOOKUP_BUCKET_BYTES, "160000")
    export = open_export(session, example_books(1).write(tmp_path))
    template_df = export.items.filter("side = 'AR' AND item_id = 2").drop("item_id")
    items_df = template_df.selectExpr("*", "explode(sequence(1L, 20000L)) AS item_id")
    return export.replace(items=materialize(items_df.select(*export.items.columns)))


def test_item_bucket_count_is_based_on_in_memory_size(many_items, output):
    items_df = load_ledger(many_items, output, ["items"]).items
    rows_per_file = collect_row_counts(items_df, "input_file_name()").values()
    assert sum(rows_per_file) == 20_000
    assert max(rows_per_file) < 1100


def test_item_change_detection_avoids_shuffle_and_recovers_from_interruption(
    many_items, output, monkeypatch
):
    load_ledger(
        many_items.replace(items=many_items.items.filter("item_id != 5")),
        output,
        ["items"],
    )
    items_df = many_items.items.filter("item_id != 7").selectExpr(
        "* EXCEPT (notes)", "if(item_id = 6, 'corrected', notes) AS notes"
    )
    # The stored table's bucket count is reused even if the session would choose fewer buckets.
    many_items.spark.conf.unset(LOOKUP_BUCKET_BYTES)
    shuffles = []
    original_differences = refresh.differences

    def record_shuffles_and_interrupt(old, new, key):
        operators = _get_executed_operators(original_differences(old, new, key))
        shuffles.extend(
            node.simpleString(100)
            for node in operators
            if node.nodeName() == "Exchange"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "differences", record_shuffles_and_interrupt)
        refresh_loaded(many_items.replace(items=items_df), output, "fix")
    assert not any("item_id" in shuffle for shuffle in shuffles)
    assert open_loaded(many_items.spark, output).items.filter("item_id = 5").isEmpty()

    result = refresh_loaded(many_items.replace(items=items_df), output, "fix")
    expected_changes = Counter([(5, "inserted"), (6, "updated"), (7, "deleted")])
    assert (
        collect_row_counts(result.changes["items"], "item_id", "change")
        == expected_changes
    )
    assert collect_row_counts(result.ledger.items) == collect_row_counts(items_df)
