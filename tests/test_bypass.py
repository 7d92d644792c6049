"""A sparse join returns the same rows as a regular join while shuffling few unmatched rows."""

from __future__ import annotations

import pytest

from cashward.plans.bypass import sparse_join, split_by_keys
from cashward.plans.sizing import KEY_FILTER_BYTES, SMALL_INPUT_BYTES
from tests.support.compare import collect_row_counts


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("extra_rows", [0, 400])
def test_matches_regular_join_on_null_duplicate_and_narrower_keys(
    spark_at_scale, how, extra_rows
):
    left_df = spark_at_scale.range(3000).selectExpr(
        "id AS row", "int(nullif(id % 1000, 7)) AS key"
    )
    right_df = spark_at_scale.range(extra_rows).selectExpr(
        "nullif(id % 300 * 5, 10) AS key", "id"
    )
    actual_df = sparse_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_most_unmatched_rows_bypass_join(spark_at_scale):
    df = spark_at_scale.range(100_000)
    keys_df = spark_at_scale.range(0, 100_000, 10)
    candidates_df, bypassed_df = split_by_keys(df, keys_df, ["id"])
    assert bypassed_df.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - bypassed_df.count() < 14_000


@pytest.mark.parametrize("keys, bypasses", [(16_384, True), (16_385, False)])
def test_skips_key_filter_when_keys_exceed_capacity(spark, keys, bypasses):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set(KEY_FILTER_BYTES, "4096")
    candidates_df, bypassed_df = split_by_keys(
        session.range(50_000), session.range(keys), ["id"]
    )
    assert candidates_df.count() + bypassed_df.count() == 50_000
    assert bypassed_df.isEmpty() != bypasses


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        sparse_join(spark.range(1), spark.range(1), ["id"], "full")
