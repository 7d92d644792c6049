"""Tests that the bidiagonal SVD matches a dense SVD and whitened vectors have unit covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashward.llm.bidiagonal import (
    bidiagonalise,
    compute_principal_directions,
    compute_singular_values,
)
from cashward.llm.queries import whitened_components
from cashward.llm.whitening import (
    CentroidStats,
    WhiteningModel,
    compute_centred_r_factor,
    identity_error,
)
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SPECTRA = {
    "spread": np.linspace(3, 1, 40),
    "graded": np.logspace(0, -11, 24),
    "all equal": np.ones(30),
    "clustered": np.repeat([5, 5 + 1e-13, 2 + 1e-9, 2, 1 + 1e-5, 1], 5),
    "singular": np.append([4, 4, 1], np.zeros(9)),
    "single": np.array([7.0]),
    "huge": np.array([3e150, 1e150]),
}


def make_vector_df(spark, vectors, element_type="double"):
    rows = [
        (i, v.tolist() if isinstance(v, np.ndarray) else v)
        for i, v in enumerate(vectors)
    ]
    return frame(spark, rows, f"vec_id long, embedding array<{element_type}>")


def random_rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size))).Q


def assert_valid_decomposition(matrix: np.ndarray, rank: int) -> None:
    values, axes = compute_principal_directions(matrix, len(matrix))
    np.testing.assert_allclose(
        values, np.linalg.svdvals(matrix), rtol=0, atol=1e-13 * values[0]
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(rank), atol=1e-9)
    matrix = matrix / values[0]
    values = values[:rank] / values[0]
    np.testing.assert_allclose(matrix.T @ matrix @ axes, axes * values**2, atol=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
def test_decomposition_is_valid_for_each_spectrum(name):
    spectrum = SPECTRA[name]
    for seed in range(10):
        matrix = (
            random_rotation(len(spectrum), seed)
            * spectrum
            @ random_rotation(len(spectrum), seed + 100)
        )
        assert_valid_decomposition(matrix, np.count_nonzero(spectrum))


def test_near_equal_singular_values_of_unreduced_matrix_have_orthogonal_vectors():
    diagonal = np.abs(np.arange(-15.0, 16)) + 3
    assert_valid_decomposition(
        np.linalg.cholesky(np.diag(diagonal) + np.eye(31, k=1) + np.eye(31, k=-1)).T, 31
    )


def test_bidiagonalise_preserves_gram_matrix():
    matrix = np.triu(np.random.default_rng(0).normal(size=(9, 9)))
    diagonal, superdiagonal, basis = bidiagonalise(matrix)
    reduced = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ basis.T
    np.testing.assert_allclose(reduced.T @ reduced, matrix.T @ matrix, atol=1e-13)


def test_tiny_singular_values_have_high_relative_accuracy():
    rng = np.random.default_rng(0)
    diagonal = 10.0 ** rng.uniform(-12, 0, 20)
    superdiagonal = 10.0 ** rng.uniform(-6, 0, 19)
    values = compute_singular_values(diagonal, superdiagonal)
    assert values[-1] < 1e-30
    assert np.prod(values / diagonal) == pytest.approx(1, rel=1e-13)


def test_multilevel_r_factor_reduction_preserves_covariance(spark):
    x = np.random.default_rng(0).normal(size=(200, 6))
    df = make_vector_df(spark, x).repartition(9)
    r_factor = compute_centred_r_factor(df, CentroidStats.of(df), fan_in=2)
    np.testing.assert_allclose(
        r_factor.T @ r_factor / 200, np.cov(x.T, bias=True), atol=1e-14
    )


def test_whitens_ill_conditioned_data_with_large_offset(spark):
    std_devs = np.logspace(0, -9, 5)
    x = (
        np.random.default_rng(0).normal(size=(400, 5))
        * std_devs
        @ random_rotation(5, 1)
        + 1000
    )
    df = make_vector_df(spark, x)
    model = WhiteningModel.fit(df)
    np.testing.assert_allclose(np.sqrt(model.variances), std_devs, rtol=0.2)
    whitened = np.array([row.whitened for row in model.apply(df).collect()])
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(5)).max()
    assert error < 1e-5 and identity_error(model.apply(df)) == pytest.approx(
        error, abs=1e-12
    )


def test_whitens_tied_variances_and_drops_zero_variance_component(spark):
    df = make_vector_df(spark, [[1, 0, 5], [-1, 0, 5], [0, 1, 5], [0, -1, 5]], "int")
    model = WhiteningModel.fit(df, components=8)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(model.apply(df)) < 1e-14


def test_deviations_are_exact_beyond_long_range(spark):
    vectors = [[2**60 + 1, 3], [-(2**60), 4], [2**60, -9], [7, 2**31]]
    df = make_vector_df(spark, vectors, "long")
    sums = [sum(column) for column in zip(*vectors)]
    actual = df.select(
        "vec_id", CentroidStats.of(df).deviation(F.col("embedding"))
    ).collect()
    assert dict(actual) == {
        vec_id: sum((4 * x - total) ** 2 for x, total in zip(vector, sums))
        for vec_id, vector in enumerate(vectors)
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (None, [1.0, 2.0]),
        (1, [4.0, 1.0]),
        (1, [4.0, 1.0]),
        (2, [3.0]),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [1.0, -math.inf]),
    ]
    input_df = frame(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    df = with_conflicting_columns(input_df, "whitened", "pos")
    model = WhiteningModel.fit(df)
    assert model.centre == CentroidStats(5, (12.0, 4.0))
    rows = model.apply(df).collect()
    assert preserves_conflicting_columns(rows)
    assert {row.vec_id for row in rows if row.whitened is None} == {4, 5, 6, 7}
    whitened = np.array([row.whitened for row in rows if row.whitened])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(2), atol=1e-14)


@pytest.mark.parametrize(
    "vectors, rows",
    [([], 0), ([None], 0), ([[0.5, 1.0]] * 3, 0), ([[3e38], [-3e38], [0.0]], 3)],
)
def test_query_handles_empty_constant_and_extreme_inputs(
    spark, tmp_path, vectors, rows
):
    make_vector_df(spark, vectors, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert len(whitened_components(spark, str(tmp_path)).collect()) == rows
