"""Tests that skew handling balances partitions without changing results, and scans are pruned."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cashward import open_export
from cashward.cli import get_commands
from cashward.controls import documents
from cashward.jobs.focus import prune_ledger
from cashward.operators.applications import with_item
from cashward.operators.fiscal import join_to_date_spans
from cashward.operators.replay import decide_requests
from cashward.plans import sizing
from cashward.plans.graph import connected_components
from cashward.plans.running import (
    group_sum,
    previous_non_null,
    running_sum,
    with_running,
)
from cashward.plans.scratch import materialize, new_scratch_path, scratch_scope
from cashward.plans.sieve import sieve, prefilter_by_keys
from cashward.plans.sizing import fits_broadcast
from cashward.plans.skew import hot_keys, lookup_join, pair_join
from cashward.streaming import monitors
from tests.support.books import Books
from tests.support.compare import collect_row_counts
from tests.support.example import Y2018, example_books

ROW_COUNT = 6000


def _explain_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def _largest_task_share(df) -> float:
    row_counts = collect_row_counts(df, "spark_partition_id()", *df.columns)
    rows_per_partition = Counter(
        partition_id for partition_id, *_ in row_counts.elements()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.fixture(scope="module")
def wide(spark_at_scale):
    """Return a session that uses the large-scale plans with AQE partition coalescing disabled."""
    session = spark_at_scale.newSession()
    for key, value in spark_at_scale.conf.getAll.items():
        if (
            key.startswith("spark.cashward")
            or key == "spark.sql.autoBroadcastJoinThreshold"
        ):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _make_skewed_df(session, hot_key="0"):
    """Build rows where half share one key. Values are often null and unrelated to sort order."""
    return session.range(0, ROW_COUNT, 1, 6).selectExpr(
        "id",
        f"if(id % 2 = 0, {hot_key}, id DIV 4 + 1) AS key",
        "hash(id) AS place",
        "if(id % 7 < 5, NULL, id % 100 - 50) AS value",
    )


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", "0"), ("left", "0"), ("left", "NULL")]
)
def test_lookup_join_distributes_hot_key(wide, how, hot_key):
    skewed_df = _make_skewed_df(wide, hot_key)
    lookup_df = wide.range(2000).selectExpr("id DIV 2 AS key", "id AS found")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )
    assert _largest_task_share(joined_df) < 0.15


def _write_skewed_receipts(data_dir: Path, memo_count: int, receipt_count: int) -> str:
    books = Books()
    common_fields = {"book_id": 1, "party_id": 1, "dist_date": "2018-01-01"}
    for item_id in range(memo_count):
        for offset, amount in ((0, 5), (memo_count, 6)):
            memo = {
                "item_id": offset + item_id,
                "amount": amount,
                "notes": "Unapplied from C-1",
            }
            books.add(
                "items", **common_fields, **memo, side="AR", doc_type="C", is_open=True
            )
    for receipt_id in range(receipt_count):
        receipt = {"receipt_id": receipt_id, "funds_type": "C", "doc_number": "1"}
        books.add("receipts", **common_fields, **receipt, amount=5, is_void=False)
    return books.write(data_dir)


@pytest.mark.parametrize(("memos", "receipts"), [(600, 2), (2, 600)])
def test_both_receipt_joins_handle_skew_on_either_side(
    wide, tmp_path, monkeypatch, memos, receipts
):
    data_dir = _write_skewed_receipts(tmp_path, memos, receipts)
    task_shares = []

    def pair_join_spy(*args):
        pairs_df = pair_join(*args)
        task_shares.append(_largest_task_share(pairs_df))
        return pairs_df

    monkeypatch.setattr(documents, "pair_join", pair_join_spy)
    ledger = open_export(wide, data_dir)
    task_shares.append(
        _largest_task_share(monitors.match_receipts(ledger.items, ledger.receipts))
    )
    for query, first_id in (
        ("stream_receipt_guard", 0),
        ("near_miss_receipt_memos", memos),
    ):
        expected_pairs = product(range(first_id, first_id + memos), range(receipts))
        pairs_df = get_commands()[query](wide, data_dir)
        assert collect_row_counts(pairs_df, "item_id", "receipt_id") == Counter(
            expected_pairs
        )
    assert len(task_shares) >= 2 and max(task_shares) < 0.25


def test_running_aggregates_distribute_skewed_group(spark, wide):
    columns = {
        "so_far": running_sum("value"),
        "overall": group_sum("value"),
        "before": previous_non_null("if(value = 49 OR value = 48, value + id, NULL)"),
    }
    single_window_df = with_running(
        _make_skewed_df(spark), ["key"], ["place", "id"], **columns
    )
    blockwise_df = with_running(
        _make_skewed_df(wide), ["key"], ["place", "id"], **columns
    )
    assert collect_row_counts(blockwise_df) == collect_row_counts(single_window_df)
    assert _largest_task_share(blockwise_df) < 0.15


@pytest.mark.parametrize("placeholder", ["NULL", "-1"])
def test_applications_without_source_item_do_not_skew_join(
    wide, messy_dir, placeholder
):
    items_df = open_export(wide, messy_dir).items
    applications_df = wide.range(ROW_COUNT).selectExpr(
        "1L AS book_id",
        "'AR' AS side",
        "id AS application_id",
        "id AS target_item_id",
        f"bigint({placeholder}) AS source_item_id",
    )
    joined_df = with_item(applications_df, items_df, "source", "left")
    assert collect_row_counts(joined_df, "source_found") == {
        (placeholder == "-1" or None,): ROW_COUNT
    }
    assert _largest_task_share(joined_df) < 0.2


def test_sieve_has_no_false_negatives_and_few_false_positives(wide):
    df = wide.range(-50_000, 50_000)
    keys_df = wide.range(-50_000, 50_000, 100)
    retained_rows = set(collect_row_counts(sieve(df, keys_df, ["id"])))
    assert retained_rows >= set(collect_row_counts(keys_df))
    assert len(retained_rows) < 1050


def test_prefilter_returns_input_unchanged_above_key_limit(wide, monkeypatch):
    df = wide.range(1000)
    monkeypatch.setattr("cashward.plans.sieve.MAX_THINNING_KEYS", 10)
    assert prefilter_by_keys(df, wide.range(10), ["id"]).count() == 10
    assert prefilter_by_keys(df, wide.range(11), ["id"]) is df


def test_sieve_matches_equal_keys_of_different_types(wide):
    df = wide.range(100).selectExpr("id", "CAST(id AS DECIMAL(18, 2)) AS amount")
    keys_df = wide.range(10).selectExpr(
        "int(id) AS id", "CAST(id AS DECIMAL(38, 2)) AS amount"
    )
    assert sieve(df, keys_df, ["id", "amount"]).count() == 10


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(1).sample(range(-(10**9), 10**9), 2000)
    edges = [("chain", src, dst) for src, dst in zip(chain, chain[1:], strict=False)]
    edges += [("hub", chain[0], leaf) for leaf in chain[1:1000]] * 2
    edges += [("hub", chain[-1], chain[-2])]
    edges_df = spark.createDataFrame(edges, "graph string, one long, other long")
    labels_df = connected_components(materialize(edges_df), ["graph"])
    assert sorted(collect_row_counts(labels_df, "graph", "component").values()) == [
        2,
        1000,
        2000,
    ]


def test_only_dataframes_of_known_small_size_are_broadcast(
    spark, spark_at_scale, messy_dir
):
    assert fits_broadcast(open_export(spark, messy_dir).years)
    assert not fits_broadcast(open_export(spark_at_scale, messy_dir).years)
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )


@pytest.mark.parametrize(
    ("threshold_in_files", "most_rows"), [(3, 1 << 20), (100, 1000)]
)
def test_highly_compressed_calendar_is_not_broadcast(
    spark, monkeypatch, capsys, threshold_in_files, most_rows
):
    session = spark.newSession()
    date_expr = "date_add(DATE '2018-01-01', int(id % 12) * 30)"
    df = session.range(600_000).selectExpr(
        "id DIV 12 AS book_id", "xxhash64(id) AS id", date_expr
    )
    df = materialize(df.toDF("book_id", "id", "day"))
    months_df = session.range(0, 120_000, 1, 1).selectExpr(
        "id DIV 12", date_expr, f"{date_expr} + 29"
    )
    periods_df = materialize(months_df.toDF("book_id", "start_date", "end_date"))
    threshold = threshold_in_files * sizing.estimate_source_bytes(periods_df)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    session.conf.set(sizing.SMALL_INPUT_BYTES, "-1")
    monkeypatch.setattr(sizing, "_MAX_BROADCAST_ROWS", most_rows, raising=False)
    joined_df = join_to_date_spans(df, periods_df, "day", "id")
    assert not re.search("BroadcastHashJoin.*Inner", _explain_plan(joined_df, capsys))
    assert joined_df.count() == 120_000


def test_scratch_tables_require_shared_storage_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///tmp/"}), "x"
    ).startswith("hdfs:///")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert [
        file.exists() for file in (unscoped_file, scoped_file, create_scratch_file())
    ] == [True, False, True]


@pytest.mark.parametrize(
    "query",
    ["cash_adjustment_outcomes", "period_cash_adjustment", "cash_basis_trial_balance"],
)
def test_plans_avoid_keyless_joins_python_udfs_and_single_partitions(
    spark_at_scale, messy_dir, capsys, query
):
    plan = _explain_plan(get_commands()[query](spark_at_scale, messy_dir), capsys)
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


def test_adjustment_decisions_limit_scans_of_large_tables(
    spark_at_scale, messy_dir, capsys
):
    decisions_df = get_commands()["cash_adjustment_outcomes"](spark_at_scale, messy_dir)
    plan = _explain_plan(decisions_df, capsys, "formatted")
    scan_counts = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    # Applications and open memos are each scanned once more up front to materialize small tables.
    assert [
        scan_counts[name] for name in ("arapply", "apapply", "cashrcpt", "gltrans")
    ] == [1, 1, 1, 1]
    assert scan_counts["aropen"] == scan_counts["apopen"] <= 4


def test_replay_runs_hot_key_detection_once(spark_at_scale, tmp_path, monkeypatch):
    books, calls = example_books(1), []
    request = {"request_id": 1, "action": "close", "requested_at": "2019-01-01"}
    books.add("requests", book_id=1, year_id=Y2018, **request)
    ledger = open_export(spark_at_scale, books.write(tmp_path))

    def hot_keys_spy(df, keys, row_id):
        calls.append(keys)
        return hot_keys(df, keys, row_id)

    monkeypatch.setattr("cashward.plans.running.hot_keys", hot_keys_spy)
    assert decide_requests(ledger, ledger.requests).first().status == "CREATED"
    assert calls == [["book_id"]]


def test_open_balance_scans_one_side_with_filter_pushdown_and_column_pruning(
    spark, messy_dir, capsys
):
    plan = _explain_plan(
        get_commands()["ar_open_balance"](spark, messy_dir), capsys, "formatted"
    )
    assert "EqualTo(aropen_open,true)" in plan
    assert "aropen_notes" not in plan
    assert "apopen" not in plan


def test_book_and_date_filters_are_pushed_down_for_few_targets(
    spark_at_scale, tmp_path, capsys
):
    ledger = open_export(spark_at_scale, example_books(2, 3).write(tmp_path))
    pruned_ledger = prune_ledger(
        ledger, ledger.years.filter(f"book_id = 3 AND year_id = {Y2018}")
    )
    plan = _explain_plan(pruned_ledger.applications, capsys, "formatted")
    assert plan.count("EqualTo(book_id,3)") == 2
    assert "GreaterThanOrEqual(arapply_distdate,2018-01-01)" in plan
    assert "LessThanOrEqual(apapply_postdate,2018-12-31)" in plan


def test_book_id_filter_is_skipped_for_many_targets(spark_at_scale, messy_dir):
    ledger = open_export(spark_at_scale, messy_dir)
    targets_df = spark_at_scale.range(5000).selectExpr("id AS book_id", "1 AS year_id")
    assert prune_ledger(ledger, targets_df).items is ledger.items
