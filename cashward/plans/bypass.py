"""Join wide rows to a table that matches only some of them, shuffling only candidate matches.

The lookup table's keys go into a single-hash Bloom filter, built with Spark's bitmap aggregate and
sized by key count. The filter only selects the rows to shuffle; the join determines every match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashward.plans.frames import union_by_name
from cashward.plans.sizing import KEY_FILTER_BYTES, is_small, get_setting

# The size of one Spark bitmap.
_BITS_PER_BITMAP = 32_768

# At 32 bits per key the false positive rate is about 1 in 32. Below 2 bits per key it exceeds a
# third, so the shuffle savings no longer justify reading the rows twice.
_AMPLE_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 32, 2


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join that avoids shuffling most unmatched rows of ``df``.

    ``lookup_df`` is read several times, so it should be persisted. It is never broadcast: Spark
    would estimate its size from compressed files, which does not bound the in-memory size of its
    arrays and strings.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A sparse join is 'inner' or 'left', not {how!r}.")
    candidates, unmatched = split_by_keys(df, lookup_df, keys)
    joined = candidates.join(lookup_df.hint("merge"), keys, how)
    return union_by_name(joined, unmatched) if how == "left" else joined


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose keys may be in ``lookup_df`` and the rest.

    Each row is in exactly one output, provided that ``df`` is deterministic. The second output is
    empty if ``df`` is small, or if the keys would saturate the largest filter that
    ``spark.cashward.keyFilterBytes`` allows to be broadcast.
    """
    num_bitmaps = 0 if is_small(df) else _estimate_bitmap_count(lookup_df)
    if not num_bitmaps:
        return df, df.filter("false")
    # Equal keys have equal hashes only if they are of the same type.
    lookup_types = dict(lookup_df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(lookup_types[key]) for key in keys))
    bitmap_index = F.pmod(F.shiftright(key_hash, 16), num_bitmaps)
    bit_position = F.pmod(key_hash, _BITS_PER_BITMAP)
    bitmaps = lookup_df.groupBy(bitmap_index.alias("_page")).agg(
        F.bitmap_construct_agg(bit_position).alias("_bitmap")
    )
    probed = df.withColumn("_page", bitmap_index).join(
        F.broadcast(bitmaps), "_page", "left"
    )
    might_match = _is_bit_set(F.col("_bitmap"), bit_position)
    candidates = probed.filter(might_match)
    unmatched = probed.filter(~might_match)
    return candidates.drop("_page", "_bitmap"), unmatched.drop("_page", "_bitmap")


def _estimate_bitmap_count(lookup_df: DataFrame) -> int:
    """Return the number of bitmaps for the filter, or 0 if none of the allowed size would help."""
    num_keys = lookup_df.count()
    max_bitmaps = (
        get_setting(lookup_df.sparkSession, KEY_FILTER_BYTES) * 8 // _BITS_PER_BITMAP
    )
    if num_keys * _LEAST_BITS_PER_KEY > max_bitmaps * _BITS_PER_BITMAP:
        return 0
    return min(num_keys * _AMPLE_BITS_PER_KEY // _BITS_PER_BITMAP + 1, max_bitmaps)


def _is_bit_set(bitmap: Column, bit_position: Column) -> Column:
    """Return whether the bit at ``bit_position`` is set; false for a null bitmap."""
    byte = F.substring(bitmap, F.shiftright(bit_position, 3).cast("int") + 1, F.lit(1))
    byte_value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(byte_value, (bit_position % 8).cast("int")).eqNullSafe(1)
