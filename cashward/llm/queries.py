"""Queries that run each operator on a full table of a corpus directory with production settings.

Queries with large outputs return digests instead, which can be used to compare two runs or two
implementations.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray
from cashward.llm.block_search import build_block_index, quantize, top_inner_products
from cashward.llm.bpe import BpeTokenizer
from cashward.llm.conversations import (
    COUNT_COLUMNS,
    repair_conversations,
    summarise_repairs,
)
from cashward.llm.frames import expand_struct, store
from cashward.llm.language import LanguageModel, identify_languages
from cashward.llm.line_chunks import remove_repeated_chunks
from cashward.llm.neighbours import build_graph_index, nearest_neighbours
from cashward.llm.packing import PackingConfig, pack_documents
from cashward.llm.sharding import assign_shards, build_group_links
from cashward.llm.simhash import near_duplicate_groups
from cashward.llm.site_templates import extract_main_text
from cashward.llm.substrings import remove_repeated_passages
from cashward.llm.suffix_dedup import remove_repeated_bytes
from cashward.llm.tasks import map_column
from cashward.llm.whitening import IS_FINITE_VECTOR, WhiteningModel, identity_error

END_OF_DOCUMENT_ID = 2
PACKING_CONFIG = PackingConfig(sequence_length=4096)

_IS_QUERY = "vec_id % 100 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning if it has fewer partitions than the default parallelism."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load the lowercase end-of-word BPE tokenizer from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BpeTokenizer.load(spark, os.path.join(directory, "word_bpe_49k.json"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer = load_word_tokenizer(spark).with_lexicon(docs_df)
    digests = map_column(
        tokenizer.round_trip(F.col("text")),
        _compute_round_trip_digests,
        "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>",
    )
    return docs_df.select("doc_id", expand_struct(digests))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats_df = store(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.md5(text_bytes)).alias("text_md5"),
        )
    )
    links_df = build_group_links(doc_stats_df, F.col("text_md5"))
    return assign_shards(doc_stats_df.drop("text_md5"), links_df, shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group.

    Groups are the connected components of fingerprints within a Hamming distance of 3.
    """
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = near_duplicate_groups(docs_df, shingle_words=3, max_distance=3)
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return per-document word counts and the kept text's SHA-256."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    return remove_repeated_passages(docs_df, min_words=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with a CRC-32 of its ids."""
    docs_df = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs_df, load_word_tokenizer(spark), END_OF_DOCUMENT_ID, PACKING_CONFIG
    ).select(
        "doc_id",
        "start",
        "length",
        map_column(F.col("ids"), _compute_checksums, "long").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the exact ten highest inner products in steps of 1/1024."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    index = build_block_index(quantize(embeddings_df, 1024))
    return top_inner_products(
        index, quantize(embeddings_df.filter(_IS_QUERY), 1024), k=10
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th vector, using the graph index."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph_index(embeddings_df), embeddings_df.filter(_IS_QUERY), k=10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding its site's template."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages_df).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars", "n_template"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = LanguageModel.fit(docs_df.filter("NOT held_out"))
    return identify_languages(
        docs_df.select("doc_id", "held_out", "text"), model
    ).selectExpr("doc_id", "held_out", "lang_pred", "score", "size(spans) AS n_spans")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to 1/1024, add a large offset, and whiten on the top 8 principal components.

    ``deviation`` is n squared times the squared distance from the mean. It is null if it overflows
    a long, in which case only ``wide_deviation`` holds the value. Input values are clamped to a
    magnitude of 2**52.
    """
    quantize_sql = (
        f"floor(1024 * greatest(least(double(c), {2.0**52}D), {-(2.0**52)}D)) + 100000"
    )
    vectors_df = store(
        read_table(spark, data_dir, "embeddings")
        .filter(IS_FINITE_VECTOR)
        .selectExpr("vec_id", f"transform(embedding, c -> {quantize_sql}) AS embedding")
    )
    model = WhiteningModel.fit(vectors_df, components=8)
    deviation = model.centre.deviation(F.col("embedding")).alias("wide_deviation")
    whitened_df = store(model.apply(vectors_df).select("vec_id", "whitened", deviation))
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.count).cast("long").alias("n"),
        F.col("wide_deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        variance_ratios[F.col("pos")].alias("explained"),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
        "wide_deviation",
    )


def repeated_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and the kept bytes' SHA-256."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs_df, min_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repair_digests(turns_df: DataFrame, conversations_df: DataFrame) -> DataFrame:
    """Summarise the errors and minimum-cost repair for each ``conv_id`` in ``conversations_df``.

    A conversation with no rows in ``turns_df`` needs no repair and gets the empty string's digest.
    """
    conv_ids_df = conversations_df.select("conv_id").distinct()
    repairs_df = summarise_repairs(repair_conversations(turns_df)).withColumnRenamed(
        "conv_id", "found"
    )
    return conv_ids_df.join(repairs_df, F.expr("conv_id <=> found"), "left").selectExpr(
        "conv_id",
        *(f"if(audit IS NULL, 0, {name}) AS {name}" for name in COUNT_COLUMNS),
        "coalesce(audit, '') AS audit",
        "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
    )


def _compute_round_trip_digests(trips: pa.StructArray) -> pa.Array:
    ids = RaggedArray.of_lists(trips.field("ids"))
    decoded = RaggedArray.of_bytes(trips.field("decoded"))
    rows = range(len(trips))
    return pa.StructArray.from_arrays(
        [
            ids.lengths,
            [hashlib.sha256(ids[row].astype("<u4")).hexdigest() for row in rows],
            [hashlib.sha256(decoded[row]).hexdigest() for row in rows],
        ],
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )


def _compute_checksums(pieces: pa.Array) -> pa.Array:
    ids = RaggedArray.of_lists(pieces)
    return pa.array(
        [zlib.crc32(ids[row].astype("<u4")) for row in range(len(ids))], pa.int64()
    )
