"""Bloom filtering of a large table before a shuffle join against relatively few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.functions.bitsets import bit_mask, is_bit_set, word_index
from cashward.functions.expressions import named_columns
from cashward.plans.frames import conform_to_schema
from cashward.plans.scratch import materialize
from cashward.plans.sizing import is_small

# The filter has 2^26 bits, so at most 2^20 words are broadcast regardless of the key count.
_KEY_FILTER_BITS = 26

# At this key count, the false positive rate is about 1 in 9.
MAX_THINNING_KEYS = 1 << (_KEY_FILTER_BITS - 3)


def sieve(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop, at scan time, most rows of ``df`` whose ``keys`` do not occur in ``keys_df``.

    This is a single-hash Bloom filter: there are no false negatives, but the caller must follow
    it with a join to remove false positives. Beyond tens of millions of keys, most rows pass.
    Building the filter costs one extra scan of ``keys_df``.
    """
    if is_small(df):
        return df
    bit_index = (
        f"shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - _KEY_FILTER_BITS})"
    )
    index_exprs = (f"{bit_index} AS _slot", f"{word_index('_slot')} AS _word")
    # Equal keys only hash to the same value if their data types match.
    bitset_df = (
        conform_to_schema(
            keys_df, {name: dtype for name, dtype in df.dtypes if name in keys}
        )
        .selectExpr(*index_exprs)
        .groupBy("_word")
        .agg(*named_columns(_bits=f"bit_or({bit_mask('_slot')})"))
    )
    return (
        df.selectExpr("*", *index_exprs)
        .join(F.broadcast(bitset_df), "_word")
        .filter(is_bit_set("_bits", "_slot"))
        .drop("_slot", "_word", "_bits")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Bloom-filter and materialize ``df``, unless it is small or too many keys would let rows pass.

    ``keys_df`` is counted first, so it should be materialized.
    """
    if is_small(df) or keys_df.count() > MAX_THINNING_KEYS:
        return df
    return materialize(sieve(df, keys_df, keys))
