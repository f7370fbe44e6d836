"""PCA whitening of embeddings, with the leading principal axes computed by spectrum slicing.

Spark aggregates the vectors into their covariance matrix V, whose size depends only on the dimension. By Sylvester's
law of inertia, the number of positive pivots in the LDL^T factorisation of V - sI equals the number of eigenvalues
above s. Bisection on that count isolates the k-th eigenvalue, Rayleigh quotient iteration converges to it cubically,
and two more counts verify that the result is the k-th eigenvalue.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.vectors import (
    filter_and_pad_vectors,
    has_integer_elements,
    is_finite,
    to_list_array,
    to_matrix,
)
from fieldledger.operators.staging import stage

# Tolerance relative to the trace: eigenvalues closer than this are treated as equal, and smaller ones as zero.
RESOLUTION = 1e-12
_EPSILON = np.finfo(float).eps
_BRACKET_BITS = 64


@dataclass(frozen=True)
class Moments:
    """Count, per-dimension sums (exact for integers) and population covariance of a set of vectors."""

    count: int
    sums: tuple[Decimal | float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(total / self.count) for total in self.sums])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. The columns of `axes` are unit principal axes, in descending order of `variances`.

    `identity_error` is the maximum absolute difference between the whitened training set's covariance and the identity.
    """

    fitted: Moments
    axes: np.ndarray
    variances: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.fitted.covariance)


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix that are greater than a given shift.

    The matrix is first reduced to tridiagonal form by Householder reflections. This preserves its eigenvalues and makes
    the shifted LDL^T factorisation linear-time and stable without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.astype(np.float64)
        self.beside = [0.0]
        for k in range(1, len(reduced)):
            reflector = reduced[k:, k - 1].copy()
            submatrix = reduced[k:, k:]
            norm = np.linalg.norm(reflector)
            self.beside.append(float(norm))
            if norm:
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= 2 * (
                    np.outer(reflector, update) + np.outer(update, reflector)
                )
        self.diagonal = np.diag(reduced).tolist()

    def above(self, shift: float) -> int:
        num_positive, pivot = 0, 1.0
        for diagonal, off_diagonal in zip(self.diagonal, self.beside, strict=True):
            pivot = (diagonal - shift - off_diagonal * off_diagonal / pivot) or -(
                _EPSILON**2
            )
            num_positive += pivot > 0
        return num_positive


def _next_eigenvector(
    matrix: np.ndarray, counter: EigenvalueCounter, basis: np.ndarray
) -> np.ndarray:
    """Return the next unit eigenvector after those in `basis`, for a symmetric matrix with eigenvalues in [0, 1]."""
    k, size = basis.shape[1] + 1, len(matrix)
    vector = np.random.default_rng(k).normal(size=size)
    low, high = 0.0, 2.0
    for _ in range(_BRACKET_BITS):
        shift = (low + high) / 2
        low, high = (shift, high) if counter.above(shift) >= k else (low, shift)
        is_isolated = (counter.above(low), counter.above(high)) == (k, k - 1)
        if not is_isolated and high - low > _EPSILON:
            continue

        shift, residual = (low + high) / 2, np.inf
        # If the Rayleigh quotient leaves the bracket, it is converging to another eigenvalue, so bisect again.
        while low - RESOLUTION <= shift <= high + RESOLUTION:
            vector = _inverse_iteration_step(matrix, shift, vector, basis)
            shift = vector @ matrix @ vector
            prev_residual = residual
            residual = np.linalg.norm(matrix @ vector - shift * vector)
            if not _EPSILON < residual <= prev_residual / 2:
                break
        # An eigenvalue lies within `residual` of the Rayleigh quotient, and the counts confirm that it is the k-th.
        if residual <= RESOLUTION and counter.above(
            shift + RESOLUTION
        ) < k <= counter.above(shift - RESOLUTION):
            return vector * np.sign(vector[np.argmax(np.abs(vector))])
    raise ArithmeticError(f"Eigenvalue {k} could not be certified")


def _inverse_iteration_step(
    matrix: np.ndarray, shift: float, vector: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Run one inverse iteration step, orthogonalising against `basis` so repeated eigenvalues get distinct vectors."""
    try:
        vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _inverse_iteration_step(matrix, shift + 4 * _EPSILON, vector, basis)
    vector /= np.abs(vector).max()
    for _ in range(2):
        vector -= basis @ (basis.T @ vector)
    return vector / np.linalg.norm(vector)


def leading_eigenpairs(
    covariance: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_pairs` non-zero eigenvalues in descending order, and their unit eigenvectors as columns.

    Repeated eigenvalues get orthogonal eigenvectors. The largest-magnitude entry of each eigenvector is positive.
    """
    axes = np.zeros((len(covariance), 0))
    trace = np.trace(covariance)
    if trace > 0:
        scaled = covariance / trace
        counter = EigenvalueCounter(scaled)
        for _ in range(min(max_pairs, counter.above(RESOLUTION))):
            axes = np.column_stack([axes, _next_eigenvector(scaled, counter, axes)])
    return (axes * (covariance @ axes)).sum(axis=0), axes


def compute_moments(df: DataFrame) -> Moments:
    """Compute the moments of a single column of finite, equal-length vectors in two passes.

    Vectors are centred before multiplication to avoid losing precision when the mean is far from zero. Each task emits
    one partial scatter matrix, row by row, and the partial matrices are summed element-wise.
    """
    (vector_col,) = df.columns
    element = F.col("col").cast(
        "decimal(28,0)" if has_integer_elements(df, vector_col) else "double"
    )
    totals = sorted(
        df.select(F.posexplode(vector_col))
        .groupBy("pos")
        .agg(F.count("*"), F.sum(element))
        .collect()
    )
    if not totals:
        return Moments(df.count(), (), np.zeros((0, 0)))
    moments = Moments(
        totals[0][1],
        tuple(total for *_, total in totals),
        np.zeros((len(totals), len(totals))),
    )
    mean = moments.mean

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = (to_matrix(batch[vector_col]) - mean for batch in batches)
        products = sum(matrix.T @ matrix for matrix in centred)
        if np.ndim(products):
            yield pa.record_batch(
                {"row": np.arange(len(mean)), "products": to_list_array(products)}
            )

    partials_df = df.mapInArrow(
        compute_scatter, "row long, products array<double>"
    ).select("row", F.posexplode("products"))
    entries = partials_df.groupBy("row", "pos").agg(F.sum("col")).toArrow()
    row_indices, col_indices, products = (
        column.to_numpy() for column in entries.columns
    )
    moments.covariance[row_indices, col_indices] = products / moments.count
    return moments


def _project_vector(
    vector_col: str, mean: np.ndarray, projection: np.ndarray
) -> Column:
    num_dims = len(mean)

    @F.arrow_udf("array<double>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        return to_list_array((to_matrix(vectors)[:, :num_dims] - mean) @ projection)

    is_valid = is_finite(vector_col)
    components = F.when(is_valid, F.col(vector_col).cast("array<double>")).otherwise(
        F.array()
    )
    padding = F.array_repeat(F.lit(0.0), num_dims)
    return F.when(
        is_valid, project_udf(F.slice(F.concat(components, padding), 1, num_dims))
    )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", components: int = 16
) -> Whitening:
    """Fit a whitening model on the distinct vectors of a column, so that duplicates do not bias the axes.

    Vectors that are null or contain a null or non-finite element are excluded, and shorter vectors are zero-padded.
    Zero-variance axes cannot be whitened and are dropped, so fewer than two distinct vectors yield no axes.
    Other columns are ignored.
    """
    train_df = stage(
        filter_and_pad_vectors(df.select(vector_col), vector_col).distinct()
    ).rows
    moments = compute_moments(train_df)
    variances, axes = leading_eigenpairs(moments.covariance, components)
    if not len(variances):
        return Whitening(moments, axes, variances, 0.0)
    whitened_df = train_df.select(
        _project_vector(vector_col, moments.mean, axes / np.sqrt(variances)).alias(
            "whitened"
        )
    )
    identity_error = np.abs(
        compute_moments(whitened_df).covariance - np.eye(len(variances))
    ).max()
    return Whitening(moments, axes, variances, float(identity_error))


def whiten(vector_col: str, model: Whitening) -> Column:
    """Project vectors onto the model's axes, scaled to zero mean and unit variance over the training set.

    Identical vectors get identical coordinates. Null or non-finite vectors return null. Shorter vectors are zero-padded
    and longer ones are truncated to the fitted dimension.
    """
    if not len(model.variances):
        return F.when(is_finite(vector_col), F.array().cast("array<double>"))
    return _project_vector(
        vector_col, model.fitted.mean, model.axes / np.sqrt(model.variances)
    )


def whiten_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    components: int = 16,
) -> DataFrame:
    """Add a `whitened` column to the embeddings. If `output_dir` is set, write both the result and the fitted axes."""
    embeddings_df = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    model = fit_whitening(embeddings_df, components=components)
    whitened_df = embeddings_df.withColumn("whitened", whiten("embedding", model))
    if output_dir:
        whitened_df.write.parquet(f"{output_dir}/whitened_embeddings.parquet")
        mean = model.fitted.mean.tolist()
        eigenpairs = zip(model.variances.tolist(), model.axes.T.tolist(), strict=True)
        axis_rows = [
            (component, variance, axis, mean)
            for component, (variance, axis) in enumerate(eigenpairs, 1)
        ]
        schema = (
            "component int, variance double, axis array<double>, mean array<double>"
        )
        spark.createDataFrame(axis_rows, schema).write.parquet(
            f"{output_dir}/whitening_axes.parquet"
        )
    return whitened_df
