"""Static lookup tables for streams, partitioned so a micro-batch reads only the buckets it needs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cashward.plans.sizing import (
    LOOKUP_BUCKET_BYTES,
    get_setting,
    estimate_source_bytes,
)
from cashward.sources.claims import make_marker_name
from cashward.sources.fingerprints import listing_fingerprint
from cashward.sources.run_table import RunTable

# Caps a table's partition count, and thus the bucket list a batch collects to the driver.
_MAX_BUCKETS = 65_536


class StaticLookupTable:
    """A table that ``build`` derives from ``sources``, hash-partitioned by ``bucket_exprs``.

    It is materialized once at ``path``, survives restarts, and is rebuilt if the source files
    change. Nothing is written if the sources fit in a single bucket or their size is unknown.
    """

    def __init__(
        self,
        path: str,
        bucket_exprs: Sequence[str],
        sources: Sequence[DataFrame],
        build: Callable[[], DataFrame],
    ):
        spark = sources[0].sparkSession
        sizes = [estimate_source_bytes(source) for source in sources]
        total_bytes = 0 if None in sizes else sum(sizes)
        self._buckets = min(
            total_bytes // get_setting(spark, LOOKUP_BUCKET_BYTES) + 1, _MAX_BUCKETS
        )
        self._bucket = (
            f"int(pmod(xxhash64({', '.join(bucket_exprs)}), {self._buckets})) AS bucket"
        )
        if self._buckets == 1:
            self._rows = build()
        else:
            fingerprint = make_marker_name(
                [listing_fingerprint(source) for source in sources]
            )
            self._rows = RunTable(spark, path).append_once(
                f"{fingerprint}.{self._buckets}",
                lambda: build()
                .selectExpr("*", self._bucket)
                .hint("rebalance", "bucket"),
                save=partial(DataFrameWriter.parquet, partitionBy="bucket"),
            )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys_df`` hashes to, including non-matching rows."""
        if self._buckets == 1:
            return self._rows
        buckets = [
            row.bucket for row in keys_df.selectExpr(self._bucket).distinct().collect()
        ]
        return self._rows.filter(F.col("bucket").isin(buckets)).drop("bucket")
