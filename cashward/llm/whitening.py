"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

Fitting never forms the covariance matrix, since squaring would halve the precision of its small
eigenvalues. It uses tall-skinny QR (TSQR) instead: each task reduces its centred rows, block by
block, to an R factor, and the R factors are combined in a tree reduction (Demmel, Grigori, Hoemmen
and Langou, "Communication-optimal parallel and sequential QR", 2012). The final R factor has the
singular values and right singular vectors of the full table and is the only matrix collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cashward.llm.arrays import RaggedArray, to_single_row_list
from cashward.llm.bidiagonal import compute_principal_directions
from cashward.llm.frames import PassthroughColumns, store
from cashward.llm.tasks import map_column, map_partitions
from cashward.llm.vectors import to_padded_matrix

IS_FINITE_VECTOR = "forall(embedding, x -> abs(double(x)) < double('inf')) IS TRUE"

# Number of R factors that one task merges sequentially in the tree reduction.
_FAN_IN = 32

# Upper bound on the rounding error of casting a long to a double.
_LONG_ROUNDING = 2048

_R_FACTOR_SCHEMA = "triangle array<double>"


@dataclass(frozen=True)
class CentroidStats:
    """Vector count and per-dimension sums. The sums are exact for integer vectors."""

    count: int
    sums: tuple[int | float, ...]

    @classmethod
    def of(cls, vectors_df: DataFrame) -> CentroidStats:
        """Compute the statistics of a DataFrame whose ``embedding`` is finite in every row."""
        is_integral = isinstance(
            vectors_df.schema["embedding"].dataType.elementType, IntegralType
        )
        sql_type, python_type = (
            ("decimal(28, 0)", int) if is_integral else ("double", float)
        )
        # Prepend 1 to every vector so that the same aggregation also yields the row count.
        totals = (
            vectors_df.selectExpr("posexplode(concat(array(1Y), embedding))")
            .groupBy("pos")
            .agg(F.sum(F.col("col").cast(sql_type)))
            .collect()
        )
        count, *sums = [python_type(total) for _, total in sorted(totals)] or [0]
        return cls(int(count), tuple(sums))

    @cached_property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a double plus its rounding residual, to keep precision at large offsets."""
        exact_means = [Fraction(total) / self.count for total in self.sums]
        residuals = [mean - Fraction(float(mean)) for mean in exact_means]
        return np.array(exact_means, float), np.array(residuals, float)

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Return the mean-centred vectors as the rows of a matrix."""
        rounded_mean, residual = self._mean
        return self._matrix(vectors) - rounded_mean - residual

    def deviation(self, vector: Column) -> Column:
        """Return the exact sum of ``(count * x - sum)**2`` for integers; null beyond 38 digits."""
        sums = np.array(self.sums, object)
        floor_mean = sums // self.count
        remainder = sums % self.count

        def compute_deviations(vectors: pa.Array) -> pa.Array:
            # Subtracting the integer part of the mean keeps most vectors within int64 arithmetic.
            max_offset = np.abs(self.centred(vectors)).max(initial=0) + _LONG_ROUNDING
            dtype = (
                np.int64
                if len(sums) * max_offset * (max_offset + self.count) < 2.0**62
                else object
            )
            offsets = self._matrix(vectors).astype(dtype) - floor_mean.astype(dtype)
            squared_norms = (offsets * offsets).sum(axis=1).astype(object)
            cross_terms = (offsets @ remainder.astype(dtype)).astype(object)
            totals = (
                self.count**2 * squared_norms
                - 2 * self.count * cross_terms
                + sum(remainder * remainder)
            )
            return pa.array(
                [t if t < 10**38 else None for t in totals], pa.decimal128(38, 0)
            )

        return map_column(vector, compute_deviations, "decimal(38, 0)")

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        dim = len(self.sums)
        return to_padded_matrix(pa.chunked_array([vectors]), dim)[:, :dim]


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA: all ``variances`` in descending order and the top ``axes`` as columns."""

    centre: CentroidStats
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, components: int | None = None) -> WhiteningModel:
        """Fit up to ``components`` principal axes (default: all) on the ``embedding`` column.

        Uses population variance (divisor n). Rows whose vector is null or has a null or non-finite
        element are skipped, duplicate rows all count, and shorter vectors are zero-padded. Equal
        variances get orthogonal axes. Zero-variance axes cannot be whitened and are dropped, so an
        empty table or one of identical vectors yields no axes. Other columns are ignored.
        """
        vectors_df = _filter_finite_vectors(df)
        centroid = CentroidStats.of(vectors_df)
        num_components = len(centroid.sums) if components is None else components
        singular_values, axes = compute_principal_directions(
            compute_centred_r_factor(vectors_df, centroid), num_components
        )
        return cls(centroid, np.square(singular_values) / max(centroid.count, 1), axes)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances[: self.axes.shape[1]] / (self.variances.sum() or 1)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``whitened``: ``embedding`` projected onto the axes and scaled to unit variance.

        The result is null for rows that ``fit`` would skip. Elements beyond the fitted dimensions
        are ignored. Other columns pass through, except that an existing ``whitened`` is replaced.
        """
        projection = self.axes / np.sqrt(self.variances[: self.axes.shape[1]])

        def project(vectors: pa.Array) -> pa.Array:
            whitened = self.centre.centred(vectors) @ projection
            lengths = np.full(len(vectors), whitened.shape[1])
            return RaggedArray.of_lengths(whitened.ravel(), lengths).to_lists()

        passthrough = PassthroughColumns(df, "embedding")
        is_finite = F.expr(IS_FINITE_VECTOR)
        whitened = map_column(
            F.when(is_finite, F.col("embedding")), project, "array<double>"
        )
        result_df = passthrough.rows.withColumn("whitened", F.when(is_finite, whitened))
        return passthrough.restore(result_df, "whitened")


def identity_error(whitened_df: DataFrame) -> float:
    """Return the max absolute error of the ``whitened`` covariance from the identity; 0 if empty."""
    df = PassthroughColumns(whitened_df, "whitened").rows
    vectors_df = _filter_finite_vectors(df.selectExpr("whitened AS embedding"))
    centroid = CentroidStats.of(vectors_df)
    r_factor = compute_centred_r_factor(vectors_df, centroid)
    covariance = r_factor.T @ r_factor / max(centroid.count, 1)
    return float(np.abs(covariance - np.eye(len(r_factor))).max(initial=0))


def compute_centred_r_factor(
    vectors_df: DataFrame, centroid: CentroidStats, fan_in: int = _FAN_IN
) -> np.ndarray:
    """Return the square ``R`` factor of the QR factorisation of the centred vectors."""
    dim = len(centroid.sums)
    if not dim:
        return np.zeros((0, 0))

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _r_factor_to_batches(
            _reduce_qr_blocks((centroid.centred(batch[0]) for batch in batches), dim)
        )

    def merge_r_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _r_factor_to_batches(
            _reduce_qr_blocks((batch[0].flatten().to_numpy() for batch in batches), dim)
        )

    r_factors_df = store(
        map_partitions(
            vectors_df.select("embedding"), factorize_partition, _R_FACTOR_SCHEMA
        )
    )
    num_factors = r_factors_df.count()
    while num_factors > 1:
        num_factors = -(-num_factors // fan_in)
        r_factors_df = map_partitions(
            r_factors_df.repartition(num_factors), merge_r_factors, _R_FACTOR_SCHEMA
        )
        # Materialize each level so that it repartitions deterministically if a downstream task retries.
        r_factors_df = store(r_factors_df) if num_factors > 1 else r_factors_df
    return np.reshape(r_factors_df.first().triangle, (dim, dim))


def _filter_finite_vectors(df: DataFrame) -> DataFrame:
    return (
        PassthroughColumns(df, "embedding")
        .rows.filter(IS_FINITE_VECTOR)
        .select("embedding")
    )


def _reduce_qr_blocks(blocks: Iterable[np.ndarray], dim: int) -> np.ndarray:
    r_factor = np.zeros((dim, dim))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([block.reshape(-1, dim), r_factor]), mode="r")
    return r_factor


def _r_factor_to_batches(r_factor: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"triangle": to_single_row_list(r_factor.ravel())})
