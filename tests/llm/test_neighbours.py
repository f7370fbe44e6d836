import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import neighbours
from fieldledger.llm.neighbours import (
    hilbert_keys,
    nearest_neighbours,
    search_embeddings,
)
from fieldledger.operators import lookup
from tests.building import collect_sorted_rows


def check_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: Sequence[int]
) -> float:
    """Check ranks and scores against exact distances and return recall@10. Vector ids are indices into `vectors`."""
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        ground_truth = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in rows] == sorted(
            (distances[row.vec_id], row.vec_id) for row in rows
        )
        hits += len({row.vec_id for row in rows} & set(ground_truth))
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_clustered_data_with_a_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 32 * 28)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=6000)] + 0.1 * rng.normal(
        size=(6000, 24)
    )
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    actual = nearest_neighbours(
        embeddings_df, F.col("vec_id") % 50 == 0, curves=4
    ).collect()
    assert check_and_compute_recall(actual, vectors, range(0, 6000, 50)) >= 0.9
    assert sorted(row.vec_id for row in actual if row.query_id == 3000) == list(
        range(0, 30, 3)
    )


def test_clustered_vectors_need_far_fewer_comparisons_than_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 1 << 14)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 24))[
        rng.integers(200, size=10_000)
    ] + 0.1 * rng.normal(size=(10_000, 24))
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    pair_counter = spark.sparkContext.accumulator(0)
    actual = nearest_neighbours(
        embeddings_df,
        F.col("vec_id") % 25 == 0,
        trial_queries=50,
        measured=pair_counter,
    ).collect()
    assert check_and_compute_recall(actual, vectors, range(0, 10_000, 25)) >= 0.9
    assert 400 * 10 < pair_counter.value < 400 * 10_000 * 0.02


def test_candidate_pairs_are_deduplicated_across_curves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 64)
    vectors = np.random.default_rng(4).normal(size=(11, 5))
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    pair_counter = spark.sparkContext.accumulator(0)
    assert (
        check_and_compute_recall(
            nearest_neighbours(
                embeddings_df, F.lit(True), measured=pair_counter
            ).collect(),
            vectors,
            range(11),
        )
        == 1
    )
    assert pair_counter.value == 11 * 11


def test_handles_invalid_rows_ties_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (4, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (9, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows += [(100 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumn("vector", F.lit("x"))
    result_df = nearest_neighbours(embeddings_df, F.col("vec_id") % 100 == 0, curves=2)
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 9, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 4, 1.0),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_duplicate_ids_and_vectors_are_merged_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, [1.0]),
        (1, [4.0]),
        (2, [4.0]),
        (3, [4.0]),
        (9, [4.0]),
        (5, [2.0]),
        (6, [1.5]),
        (7, [1.5]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result_df = nearest_neighbours(
        embeddings_df, F.col("vec_id").isin(5, 9), k=2, curves=2
    )
    expected = [(5, 1, 6, 0.5), (5, 2, 7, 0.5), (9, 1, 1, 0.0), (9, 2, 2, 0.0)]
    assert (
        collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score")
        == expected
    )


def test_vectors_with_mismatched_dimensions_are_included(spark):
    rows = [
        (0, [1.0, 0.0, 2.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0]),
        (4, [9.0, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result_df = nearest_neighbours(embeddings_df, F.col("vec_id") == 0, k=3, curves=2)
    assert collect_sorted_rows(result_df, "vec_id", "score") == [
        (1, 2.0),
        (2, 2.0),
        (3, 2.0),
    ]


def test_recall_on_queries_held_out_from_window_tuning(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 12))
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    is_query = F.col("vec_id") % 10 == 0
    tuning_ids = {
        row.vec_id
        for row in embeddings_df.filter(is_query)
        .orderBy(F.xxhash64("vec_id"))
        .limit(50)
        .collect()
    }
    actual = (
        nearest_neighbours(embeddings_df, is_query, trial_queries=50)
        .filter(~F.col("query_id").isin(tuning_ids))
        .collect()
    )
    assert (
        check_and_compute_recall(
            actual,
            vectors,
            [query_id for query_id in range(0, 6000, 10) if query_id not in tuning_ids],
        )
        >= 0.9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_result_is_empty_without_rows_candidates_or_queries(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert (
        nearest_neighbours(embeddings_df, F.col("vec_id") == 0, curves=2).collect()
        == []
    )


def test_job_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        check_and_compute_recall(
            search_embeddings(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )
