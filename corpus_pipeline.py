"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, updating ``n_chars`` whenever the text changes. See each
operator's docstring for how nulls, long texts, ties and duplicate rows are handled. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.llm.frames import PassthroughColumns
from cashward.llm.language import LanguageModel, identify_languages
from cashward.llm.line_chunks import remove_repeated_chunks
from cashward.llm.packing import pack_documents
from cashward.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_CONFIG,
    read_table,
    load_word_tokenizer,
)
from cashward.llm.simhash import drop_near_duplicates
from cashward.llm.substrings import remove_repeated_passages
from cashward.plans.scratch import resolve_output_path, scratch_scope
from cashward.session import build_session
from cashward.sources import files
from cashward.sources.claims import claim_folder_for_tables
from cashward.sources.fingerprints import content_fingerprints

# Keep a document if one known language accounts for at least this fraction of its letters.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents in unknown languages.

    Null texts and texts without letters are also dropped. A missing ``lang`` is filled with the
    prediction. If no document is labelled, every document containing a letter is kept.
    """
    passthrough = PassthroughColumns(docs, "text", "lang")
    model = LanguageModel.fit(passthrough.rows)
    if not model.languages:
        return passthrough.restore(
            passthrough.rows.filter(F.col("text").rlike(r"\p{L}"))
        )
    filtered_df = identify_languages(passthrough.rows, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return passthrough.restore(
        filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    return passthrough.restore(
        _drop_empty_documents(remove_repeated_chunks(passthrough.rows))
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linking those within Hamming distance 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping the first, and drop documents left empty."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    return passthrough.restore(
        _drop_empty_documents(remove_repeated_passages(passthrough.rows, min_words=50))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their token IDs as segments of 4096-token sequences."""
    return pack_documents(
        docs, load_word_tokenizer(spark), END_OF_DOCUMENT_ID, PACKING_CONFIG
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", remove_repeated_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result.

    Each stage writes to a subdirectory of ``output``, which defaults to a new directory under the
    session's ``spark.checkpoint.dir``. Rerunning with the same ``output`` resumes after the last
    completed stage, and fails if any value in the input documents has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = resolve_output_path(spark, output)
    if output:
        claim_folder_for_tables(
            spark, output, content_fingerprints({"documents": docs})
        )
    for name, stage in STAGES:
        docs = _read_or_materialize(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that keeps each stage's result")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


def _read_or_materialize(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the successful attempt in ``folder``, first writing a new one if none exists."""
    if success_markers := files.matching(spark, f"{folder}/*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].rpartition("/")[0])
    attempt_path = f"{folder}/{uuid4().hex}"
    with scratch_scope():
        build().write.parquet(attempt_path)
    return spark.read.parquet(attempt_path)


def _drop_empty_documents(deduped_df: DataFrame) -> DataFrame:
    has_content = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return deduped_df.filter(has_content).withColumn(
        "n_chars", F.length("text").cast("long")
    )


if __name__ == "__main__":
    main()
