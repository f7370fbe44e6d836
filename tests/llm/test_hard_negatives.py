import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import hard_negatives
from tests.building import collect_sorted_rows


def mine_reference_triples(rows: list[tuple], anchor_modulus: int) -> list[tuple]:
    triples = []
    for anchor_id, label, anchor in rows:
        if anchor_id % anchor_modulus == 0:
            ranked = sorted(
                (-np.dot(anchor, vector), vec_id, vec_label)
                for vec_id, vec_label, vector in rows
            )
            positives = [
                (vec_id, -score)
                for score, vec_id, vec_label in ranked
                if vec_label == label and vec_id != anchor_id
            ]
            negatives = [
                (vec_id, -score)
                for score, vec_id, vec_label in ranked
                if vec_label != label
            ]
            for positive_id, pos_score in positives[:5]:
                hard_negs = [
                    (vec_id, score)
                    for vec_id, score in negatives
                    if 50 * pos_score <= 100 * score <= 95 * pos_score
                ][:3]
                triples += [
                    (anchor_id, positive_id, rank, vec_id, pos_score, neg_score)
                    for rank, (vec_id, neg_score) in enumerate(hard_negs, 1)
                ]
    return sorted(triples)


@pytest.mark.parametrize(
    ("dimensions", "spread", "tiny_tiles"),
    [(1, 9, False), (7, 2, True), (64, 40, True)],
)
def test_mining_matches_brute_force_with_ties_and_skewed_labels(
    spark, monkeypatch, dimensions, spread, tiny_tiles
):
    if tiny_tiles:
        monkeypatch.setattr(hard_negatives, "ANCHOR_COMPONENTS", 20 * dimensions)
        monkeypatch.setattr(hard_negatives, "ROW_COMPONENTS", 150 * dimensions)
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread + 1, (700, dimensions))
    vectors[rng.random(700) < 0.3] = vectors[0]
    labels = np.where(rng.random(700) < 0.4, 0, rng.integers(1, 60, 700))
    rows = list(zip(range(-100, 600), labels.tolist(), vectors.tolist(), strict=True))

    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, label int, embedding array<long>"
    )
    result_df = hard_negatives.mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 9 == 0
    )
    assert (
        collect_sorted_rows(result_df, *result_df.columns)
        == mine_reference_triples(rows, 9)
        != []
    )


def test_bounds_keep_in_range_pairs_and_prune_most_pairs_of_smooth_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(2000, 16)), 4, axis=1)
        + rng.normal(size=(2000, 64)) / 5
    )
    stats = hard_negatives.compute_segment_stats(
        np.arange(2000), np.zeros(2000), vectors
    )
    scores = vectors[:50] @ vectors.T
    anchors = stats.part(slice(50))
    min_scores, max_scores = np.quantile(scores, [0.99, 0.999], axis=1, method="lower")

    is_candidate = np.zeros(scores.shape, bool)
    is_candidate[
        hard_negatives.find_candidate_pairs(
            anchors, stats, ~is_candidate, min_scores, max_scores
        )
    ] = True
    assert is_candidate[
        (min_scores[:, None] <= scores) & (scores <= max_scores[:, None])
    ].all()
    assert is_candidate.mean() < 0.02 and [
        level.means.shape[1] for level in stats.levels
    ] == [1, 4, 16, 32]


def test_handles_invalid_rows_duplicate_ids_and_empty_input(spark):
    valid_rows = [
        (0, 1, [10.0, 0.0]),
        (1, 1, [10.0, 3.0]),
        (2, 2, [9.5]),
        (3, 2, [5.0, 1.0]),
        (4, 2, [9.6, 0.0]),
    ]
    valid_rows.append((5, 2, []))
    invalid_rows = [
        (6, None, [9.0]),
        (None, 2, [9.0]),
        (7, 2, None),
        (8, 2, [9.0, None]),
        (9, 2, [9.0, math.nan]),
    ]
    rows = [
        (*row, "x")
        for row in [*valid_rows, *invalid_rows, valid_rows[1], (3, 7, [9.0, 0.0])]
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id int, label int, embedding array<double>, vector string"
    )
    result_df = hard_negatives.mine_hard_negatives(embeddings_df, F.col("vec_id") == 0)
    assert collect_sorted_rows(result_df, *result_df.columns) == [
        (0, 1, 1, 2, 100.0, 95.0),
        (0, 1, 2, 3, 100.0, 50.0),
    ]
    assert (
        hard_negatives.mine_hard_negatives(
            embeddings_df, F.lit(None).cast("boolean")
        ).collect()
        == []
    )
    assert (
        hard_negatives.mine_hard_negatives(
            embeddings_df.limit(0), F.lit(True)
        ).collect()
        == []
    )


def test_raises_overflow_instead_of_rounding_integer_scores():
    with pytest.raises(OverflowError):
        hard_negatives.compute_segment_stats(
            np.zeros(1), np.zeros(1), np.array([[2**30]])
        )


def test_job_matches_brute_force(spark, sample_data):
    table = pq.read_table(
        sample_data / "sf0.01/embeddings.parquet",
        columns=["vec_id", "label", "embedding"],
    )
    expected = mine_reference_triples(
        [tuple(row.values()) for row in table.to_pylist()], 50
    )
    result_df = hard_negatives.mine_embeddings(spark, str(sample_data / "sf0.01"))
    assert np.allclose(collect_sorted_rows(result_df, *result_df.columns), expected)
