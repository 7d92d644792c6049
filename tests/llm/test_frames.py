"""Test that shared helpers distribute large groups and results survive lost shuffle output."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from cashward.llm.frames import PassthroughColumns, with_offsets
from cashward.llm.packing import PackingConfig, pack_documents
from cashward.llm.substrings import remove_repeated_passages
from cashward.llm.tasks import map_column
from tests.llm import brute_force
from tests.llm.corpora import frame, generate_text
from tests.support.faults import losing_shuffle_output


def test_offsets_accumulate_across_range_partitions_of_a_group(spark):
    df = spark.range(0, 900, 1, 5).selectExpr("id", "id % 3 = 0 AS kind")
    rows = (
        with_offsets(df, F.col("id"), [F.desc("id")], ["kind"])
        .sort(F.desc("id"))
        .collect()
    )
    for kind in (False, True):
        group_rows = [row for row in rows if row.kind == kind]
        assert [row.offset + row.id for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )


def test_passthrough_preserves_arbitrary_column_names(spark):
    df = spark.sql("SELECT 1 AS TEXT, 2 AS twice, 3 AS twice, 4 AS `a.b`, 5 AS n")
    passthrough = PassthroughColumns(df, "text")
    result_df = passthrough.restore(
        passthrough.rows.withColumn("n", F.col("text") + 8), "n"
    )
    assert (result_df.columns, result_df.first()) == (df.columns, (1, 2, 3, 4, 9))


def test_passthrough_preserves_duplicates_of_input_column_name(spark):
    df = spark.sql("SELECT 1 AS TEXT, 2 AS text, 3 AS text")
    passthrough = PassthroughColumns(df, "text")
    result_df = passthrough.restore(
        passthrough.rows.withColumn("text", F.col("text") * 10)
    )
    assert (result_df.columns, result_df.first()) == (df.columns, (1, 20, 3))


def test_map_column_limits_batch_size_without_splitting_rows(spark):
    docs_df = frame(
        spark, [(0, "x" * 5000)] + [(doc_id, "x" * 96) for doc_id in range(1, 200)]
    )

    def get_batch_sizes(texts):
        return pa.array([len(texts)] * len(texts))

    batch_sizes = dict(
        docs_df.select(
            "doc_id", map_column(F.col("text"), get_batch_sizes, "long", 1000)
        ).collect()
    )
    assert batch_sizes[0] == 1 and max(batch_sizes.values()) <= 10


def test_results_survive_lost_shuffle_output(spark, tokenizer, library):
    docs = [
        (doc_id, f"{generate_text(12, doc_id % 7)}. {generate_text(9, doc_id)}")
        for doc_id in range(60)
    ]
    with losing_shuffle_output(spark, times=10, every_seconds=0.7):
        cleaned_df = remove_repeated_passages(frame(spark, docs).repartition(4), 10)
        pieces = pack_documents(
            cleaned_df, tokenizer, 2, PackingConfig(64, sequences_per_stretch=4)
        )
        pieces = pieces.collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    expected_ids = [
        library.encode(" ".join(words)).ids + [2]
        for words in brute_force.deduplicate_word_windows(docs, 10)
    ]
    assert [token for piece in pieces for token in piece.ids] == sum(expected_ids, [])
    assert (
        max(Counter((piece.sequence_id, piece.offset) for piece in pieces).values())
        == 1
    )
