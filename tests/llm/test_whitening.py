import math

import numpy as np
import pytest

from fieldledger.llm import whitening
from tests.building import collect_sorted_rows


def make_matrix_with_eigenvalues(eigenvalues: list[float], seed: int = 0) -> np.ndarray:
    orthogonal = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return orthogonal * eigenvalues @ orthogonal.T


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 64),
        [5, 5, 5, 2, 2, 1, 0, 0],
        [1, 1 + 1e-13, 1 + 1e-10, 1 + 1e-7, 0.5],
        np.logspace(0, -9, 12),
        [3] * 6,
        [1e30, 1e29],
        [7],
    ],
)
def test_spectrum_slicing_returns_leading_eigenpairs_in_order(values, seed):
    covariance = (
        make_matrix_with_eigenvalues(values, seed)
        if seed
        else np.diag(np.array(values, float))
    )
    eigenvalues, eigenvectors = whitening.leading_eigenpairs(covariance, 16)
    expected = sorted((value for value in values if value), reverse=True)[:16]
    assert np.allclose(eigenvalues, expected, rtol=0, atol=2e-12 * sum(values))
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-12
    )
    assert np.allclose(
        covariance @ eigenvectors,
        eigenvectors * eigenvalues,
        rtol=0,
        atol=2e-12 * sum(values),
    )


def test_counts_eigenvalues_above_shift():
    eigenvalues = [-2.0, -1.0, 0.25, 0.25, 3.0, 4.0]
    counter = whitening.EigenvalueCounter(make_matrix_with_eigenvalues(eigenvalues))
    assert [counter.above(shift) for shift in (-3, -1.5, 0, 0.3, 3.5, 5)] == [
        6,
        5,
        4,
        2,
        1,
        0,
    ]
    # The first pivot is zero here.
    assert whitening.EigenvalueCounter(np.array([[0.0, 1.0], [1.0, 0.0]])).above(0) == 1


def test_isolated_eigenvalues_converge_in_few_solves(monkeypatch):
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    whitening.leading_eigenpairs(
        make_matrix_with_eigenvalues(np.linspace(1, 2, 64)), 16
    )
    assert len(solve_calls) <= 16 * 8


def test_whitening_handles_large_mean_and_fits_on_deduplicated_vectors(spark):
    distinct = np.random.default_rng(1).normal(size=(300, 6)) * [9, 1, 4, 2, 7, 3] + 1e9
    vectors = [*distinct.tolist(), *[distinct[0].tolist()] * 500]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "id long, embedding array<double>"
    ).repartition(5)
    model = whitening.fit_whitening(df, components=4)

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (np.array(vectors) - distinct.mean(axis=0))
        @ eigenvectors[:, :1:-1]
        / np.sqrt(eigenvalues[:1:-1])
    )
    whitened_df = df.withColumn("whitened", whitening.whiten("embedding", model))
    actual = np.array(
        [vector for _, vector in collect_sorted_rows(whitened_df, "id", "whitened")]
    )
    assert np.allclose(actual * np.sign(actual[1] * expected[1]), expected, atol=1e-5)
    assert np.allclose(model.explained, eigenvalues[:1:-1] / eigenvalues.sum())
    assert model.fitted.count == 300 and model.identity_error < 1e-9


def test_handles_short_null_and_non_finite_vectors(spark):
    vectors = [
        [1.0, 0.0],
        [-1.0],
        [],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0, 5.0],
    ]
    rows = [(index, vector, "x") for index, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "id int, v array<float>, col string")
    model = whitening.fit_whitening(df, "v")
    actual = [
        vector
        for _, vector in collect_sorted_rows(
            df.withColumn("w", whitening.whiten("v", model)), "id", "w"
        )
    ]
    assert (
        actual[:3] == [pytest.approx([sign * math.sqrt(1.5)]) for sign in (1, -1, 0)]
        and actual[3:] == [None] * 4
    )


def test_integer_sums_are_exact(spark):
    df = spark.createDataFrame(
        [([2**62 + offset],) for offset in (1, 2, 4)], "embedding array<long>"
    )
    assert whitening.compute_moments(df).sums == (3 * 2**62 + 7,)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [[]]])
def test_zero_variance_yields_no_components(spark, vectors):
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<double>"
    )
    model = whitening.fit_whitening(df)
    assert [
        row[0] for row in df.select(whitening.whiten("embedding", model)).collect()
    ] == [[]] * len(vectors)


def test_job_writes_whitened_embeddings_and_axes(spark, sample_data, tmp_path):
    whitening.whiten_embeddings(
        spark, str(sample_data / "sf0.01"), str(tmp_path), components=3
    )
    saved_df = spark.read.parquet(
        str(tmp_path / "whitened_embeddings.parquet")
    ).dropDuplicates(["embedding"])
    assert np.allclose(
        np.cov(np.array(collect_sorted_rows(saved_df, "whitened")).T, bias=True),
        np.eye(3),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "whitening_axes.parquet")), "component"
    ) == [1, 2, 3]
