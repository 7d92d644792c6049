"""Helpers shared by both vector searches: input validation and batched search of index shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray, run_start_mask
from cashward.llm.frames import store
from cashward.llm.tasks import map_groups, map_partitions
from cashward.plans.frames import union_by_name

# Queries are broadcast in batches of about this size, or smaller if high-dimensional vectors would
# exceed ``_COMPONENTS_PER_BATCH``. Each batch is then searched one chunk at a time.
QUERIES_PER_BATCH = 65_536
_COMPONENTS_PER_BATCH = 4 << 20
_QUERIES_PER_CHUNK = 512

ShardSearch = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class TopKRanking:
    """Selects the top ``k`` results per query by ``measures``, breaking ties by the smaller id."""

    k: int
    measures: dict[str, str]
    highest_first: bool

    @property
    def schema(self) -> str:
        return ", ".join(
            ["query_id long, vec_id long", *map(" ".join, self.measures.items())]
        )

    def best_of(self, candidates: pa.Table) -> pa.Table:
        """Return the top ``k`` rows per query from an in-memory table."""
        direction = "descending" if self.highest_first else "ascending"
        sort_keys = [(name, direction) for name in self.measures]
        candidates = candidates.sort_by(
            [("query_id", "ascending"), *sort_keys, ("vec_id", "ascending")]
        )
        query_ids = candidates["query_id"].to_numpy()
        by_query = RaggedArray(
            query_ids,
            np.append(np.flatnonzero(run_start_mask(query_ids)), len(query_ids)),
        )
        return candidates.filter(by_query.positions() < self.k)

    def ranked(self, candidates_df: DataFrame) -> DataFrame:
        """Merge the candidates from all tasks and keep ``rank`` 1 to ``k`` for each query."""
        sort_cols = map(F.desc if self.highest_first else F.asc, self.measures)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(*sort_cols, "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= self.k)


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized index with ``shard`` ids from 0 to ``shards - 1``, each fitting in one task."""

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, df: DataFrame) -> ShardedIndex:
        """Create an index from previously saved rows, inferring the shard count."""
        return cls(df, (df.agg(F.max("shard")).first()[0] or 0) + 1)

    def search(
        self,
        queries: DataFrame,
        open_shard: Callable[[pa.Table], ShardSearch],
        ranking: TopKRanking,
        queries_per_batch: int = QUERIES_PER_BATCH,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top results over all shards.

        Shards are read in place. Each task scans many shards in sequence and keeps a running top-k,
        so shuffle size scales with the number of queries and cores rather than with the index.
        """
        sc, queries = queries.sparkSession.sparkContext, store(queries)
        num_queries, num_components = queries.selectExpr(
            "count(*)", "nvl(sum(size(vector)), 0)"
        ).first()
        num_batches = math.ceil(
            max(
                1,
                num_queries / queries_per_batch,
                num_components / _COMPONENTS_PER_BATCH,
            )
        )
        shards_df = self._packed.coalesce(2 * sc.defaultParallelism)

        def search_batch(batch_id: int) -> DataFrame:
            batch_df = queries.filter(
                f"pmod(xxhash64(vec_id), {num_batches}) = {batch_id}"
            )
            broadcast_queries = sc.broadcast(batch_df.toArrow())
            search_partition = partial(
                _search_shards,
                asked=broadcast_queries,
                open_shard=open_shard,
                ranking=ranking,
            )
            top_k_df = store(
                ranking.ranked(
                    map_partitions(shards_df, search_partition, ranking.schema)
                )
            )
            broadcast_queries.destroy()
            return top_k_df

        return union_by_name(*map(search_batch, range(num_batches)))

    @cached_property
    def _packed(self) -> DataFrame:
        """Each shard serialized as one value in its own file, so it never spans input splits."""
        partitioned_df = self.rows.selectExpr(
            "*", "int(shard) AS task"
        ).repartitionById(self.shards, "task")
        return store(
            map_groups(partitioned_df, ["task"], _serialize_shard, "data binary")
        )


def filter_valid_vectors(df: DataFrame, condition: str = "true") -> DataFrame:
    """Return ``vec_id`` and ``embedding`` as a ``vector`` of doubles, filtered by ``condition``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Each id
    represents one item, so duplicate ids are resolved by keeping the smallest valid vector.
    """
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")
        .filter(condition)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def estimate_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def to_padded_matrix(lists: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix with at least ``min_width`` columns."""
    rows = RaggedArray.of_lists(lists.combine_chunks())
    matrix = np.zeros(
        (len(rows), rows.lengths.max(initial=min_width)), rows.values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix


def _serialize_shard(shard: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, shard.schema) as writer:
        writer.write_table(shard)
    return pa.table({"data": [sink.getvalue().to_pybytes()]})


def _search_shards(
    shards: Iterator[pa.RecordBatch],
    asked: Broadcast,
    open_shard: Callable[[pa.Table], ShardSearch],
    ranking: TopKRanking,
) -> Iterator[pa.RecordBatch]:
    queries, top_k_by_chunk = asked.value, {}
    for data in (data for batch in shards for data in batch["data"]):
        search_shard = open_shard(pa.ipc.open_stream(data.as_py()).read_all())
        for offset in range(0, len(queries), _QUERIES_PER_CHUNK):
            results = search_shard(queries.slice(offset, _QUERIES_PER_CHUNK))
            top_k_by_chunk[offset] = (
                ranking.best_of(pa.concat_tables([top_k_by_chunk[offset], results]))
                if offset in top_k_by_chunk
                else results
            )
    for results in top_k_by_chunk.values():
        yield from results.to_batches()
