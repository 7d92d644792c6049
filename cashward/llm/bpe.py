"""Byte-pair encoding and decoding, with frequent words precompiled into a transducer.

Spark counts words across the corpus. The most frequent are encoded once and compiled into a
minimal transducer, which every executor memory-maps. Each task looks up a batch's distinct words
in it and applies the merge table only to the misses. Token ids match the ``tokenizers`` library
regardless of the lexicon's contents; no special tokens are added, and nothing is truncated or
padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray
from cashward.llm.frames import store
from cashward.llm.tasks import map_batches, map_column, distribute_file
from cashward.llm.transducer import Transducer
from cashward.llm.vocabulary import Vocabulary

# Together with the word count, this bounds the lexicon size. Longer words use the merge table.
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class BpeTokenizer:
    """A handle to a tokenizer's files, small enough to serialise with every task.

    ``encode``, ``decode`` and ``round_trip`` are column functions, so other columns, duplicate rows
    and empty tables need no special handling. A null text or list is treated as empty, and texts
    are never truncated.
    """

    definition_file: str
    lexicon_file: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BpeTokenizer:
        """Distribute a tokenizer JSON file to the executors, starting with an empty lexicon."""
        return cls(
            distribute_file(spark, Path(path).read_bytes(), ".json"),
            distribute_file(spark, Transducer.compile({}).to_bytes(), ".arrow"),
        )

    @property
    def vocabulary(self) -> Vocabulary:
        return _load_vocabulary(self.definition_file)

    @property
    def lexicon(self) -> Transducer:
        return Transducer.map_file(SparkFiles.get(self.lexicon_file))

    def count_words(self, docs: DataFrame) -> DataFrame:
        """Count the ``occurrences`` of each normalised ``word`` (as bytes) in ``text``."""

        def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            words = self.vocabulary.split(RaggedArray.of_bytes(batch["text"]))
            counts = np.bincount(words.codes.values)
            yield pa.record_batch({"word": words.distinct, "occurrences": counts})

        partial_counts = map_batches(
            docs.select("text"), count_batch, "word binary, occurrences long"
        )
        return partial_counts.groupBy("word").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def with_lexicon(self, docs: DataFrame, size: int = 65_536) -> BpeTokenizer:
        """Compile the ``size`` most frequent words of ``docs``, breaking ties by byte order."""
        counts = store(
            self.count_words(docs).filter(F.length("word") <= MAX_LEXICON_WORD_LENGTH)
        )
        candidates = counts.filter(
            F.col("occurrences") >= _min_count_threshold(counts, size)
        )
        top_words = candidates.orderBy(F.desc("occurrences"), "word").limit(size)
        words = top_words.toArrow()["word"].combine_chunks()
        ids = self.vocabulary.merge(RaggedArray.of_bytes(words)).to_lists()
        lexicon = Transducer.compile(dict(zip(words.to_pylist(), ids.to_pylist())))
        lexicon_file = distribute_file(docs.sparkSession, lexicon.to_bytes(), ".arrow")
        return replace(self, lexicon_file=lexicon_file)

    def encode(self, text: Column) -> Column:
        """Encode text into an ``array<int>`` of token ids."""
        return map_column(text, self._encode, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids, including special tokens. Unknown ids are skipped."""
        return map_column(
            ids, lambda id_lists: self.vocabulary.decode(id_lists), "string"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode then decode text, returning a struct of token ``ids`` and ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = self.vocabulary.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_column(
            text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )

    def encode_batch(self, texts: RaggedArray) -> RaggedArray:
        """Encode a batch of byte strings into token ids, for use inside a task."""
        words = self.vocabulary.split(texts)
        distinct_words = RaggedArray.of_bytes(words.distinct)
        in_lexicon, lexicon_ids = self.lexicon.look_up(distinct_words)
        fallback_ids = self.vocabulary.merge(
            distinct_words.take(np.flatnonzero(~in_lexicon))
        )
        return words.expand(
            RaggedArray.interleave(in_lexicon, lexicon_ids, fallback_ids)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return self.encode_batch(RaggedArray.of_bytes(texts)).to_lists()


def _min_count_threshold(counts: DataFrame, size: int) -> int:
    """Return the largest power-of-two count that at least ``size`` words reach, or 1.

    Without this prefilter, every partition would send its top words to the single ranking task.
    """
    histogram = counts.groupBy(F.length(F.bin("occurrences"))).count().collect()
    cumulative_words = 0
    for bit_length, num_words in sorted(histogram, reverse=True):
        cumulative_words += num_words
        if cumulative_words >= size:
            return 1 << (bit_length - 1)
    return 1


@lru_cache(maxsize=1)
def _load_vocabulary(shared_file: str) -> Vocabulary:
    """Load the vocabulary, cached so it is parsed once per Python worker rather than per task."""
    return Vocabulary(Path(SparkFiles.get(shared_file)).read_bytes())
