import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldledger.llm.segmentation import (
    decode_pieces,
    load_vocabulary,
    sample_segmentations,
    segment_documents,
)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/piece_bpe_32k.model"


def compute_segmentation_probabilities(
    text: str, model_file: str, alpha: float
) -> dict[tuple[int, ...], float]:
    vocabulary = load_vocabulary(model_file)
    piece_to_id = {
        piece: i
        for i, piece in enumerate(vocabulary.spellings)
        if i not in vocabulary.byte_ids
    }

    def enumerate_segmentations(suffix: bytes) -> list[tuple[int, ...]]:
        prefix_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:end]], *tail)
                for end in prefix_ends
                for tail in enumerate_segmentations(suffix[end:])
            ]
            if suffix
            else [()]
        )

    segmentations = enumerate_segmentations(f" {text}".encode())
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_k_returns_every_segmentation_once_with_its_probability(
    documents, model_file
):
    expected = compute_segmentation_probabilities("the cat", model_file, 0.5)
    actual = sample_segmentations(
        documents(["the cat"]), model_file, k=len(expected) + 5
    ).collect()
    assert sorted(row.rank for row in actual) == list(range(1, len(expected) + 1))
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in actual
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in actual} == {0.0}


def test_distribution_matches_sampling_without_replacement(documents, model_file):
    probs = compute_segmentation_probabilities("in it", model_file, 0.1)
    num_trials = 6000
    actual = sample_segmentations(
        documents(["in it"] * num_trials), model_file, k=3, alpha=0.1
    ).collect()
    second_draw_probs = {
        a: sum(q * p / (1 - q) for b, q in probs.items() if b != a)
        for a, p in probs.items()
    }
    for rank, distribution in [(1, probs), (2, second_draw_probs)]:
        counts = Counter(tuple(row.ids) for row in actual if row.rank == rank)
        assert all(
            abs(counts[ids] / num_trials - p) < 4.5 * math.sqrt(p / num_trials)
            for ids, p in distribution.items()
        )

    estimated_length = (
        sum(
            math.exp(row.log_probability - row.log_inclusion) * len(row.ids)
            for row in actual
        )
        / num_trials
    )
    assert estimated_length == pytest.approx(
        sum(p * len(ids) for ids, p in probs.items()), rel=0.04
    )


def test_edge_case_texts_round_trip(documents, prose, model_file):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a\nb\t\r\0",
        "▁ literal",
        "日本語🙂𝒳",
        "<s></s><0x41>",
    ]
    texts += ["z" * 5000, prose(30_000)]
    docs_df = documents(texts, ids=["x"] * len(texts), key=[None] * len(texts))
    samples_df = sample_segmentations(docs_df, model_file, k=3)
    actual = samples_df.withColumn(
        "decoded", decode_pieces(F.col("ids"), model_file)
    ).collect()

    assert all(
        row.round_trip and row.decoded == (texts[row.doc_id] or "") for row in actual
    )
    assert all(
        np.isfinite(row.log_inclusion) and row.log_inclusion <= 0 for row in actual
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in actual}) == len(actual)
    assert [row.ids for row in actual if row.doc_id < 2] == [[], []]
    assert sum(row.doc_id == 9 for row in actual) == 3
    processor = SentencePieceProcessor(model_file=model_file)
    assert all(
        processor.decode(row.ids) == texts[row.doc_id]
        for row in actual
        if row.doc_id in (4, 6, 9)
    )


def test_long_texts_without_spaces_are_fully_segmented(documents, prose, model_file):
    texts = [prose(10_000).replace(" ", ""), "日本語の文章" * 2000]
    samples_df = sample_segmentations(documents(texts), model_file, k=2)
    actual = samples_df.withColumn(
        "decoded", decode_pieces(F.col("ids"), model_file)
    ).collect()
    assert all(
        row.decoded == texts[row.doc_id] and np.isfinite(row.log_probability)
        for row in actual
    )
    # No vocabulary piece spans two of these Japanese characters, so that text has only one segmentation.
    assert Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in actual}
    ) == {0: 2, 1: 1}


def test_sampling_is_deterministic_per_row_key_and_seed(documents, prose, model_file):
    text = prose(40)
    rows = [(1, text), (1, text), (2, text), (None, text)] + [
        (10 + i, prose(20)) for i in range(20)
    ]

    def collect_samples(rows: list, num_partitions: int, seed: int = 0) -> list[tuple]:
        samples = sample_segmentations(
            documents(rows, num_partitions), model_file, seed=seed
        ).collect()
        return sorted((row.doc_id or 0, row.rank, row.ids) for row in samples)

    baseline = collect_samples(rows, 1)
    assert (
        baseline == collect_samples(rows[::-1], 5) != collect_samples(rows, 1, seed=1)
    )
    top_ranked_ids = [ids for _, rank, ids in baseline if rank == 1]
    assert top_ranked_ids[1] == top_ranked_ids[2] != top_ranked_ids[3]


def test_decode_handles_null_empty_and_invalid_ids(spark, model_file):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, -4, 10**6, 2],), ([3 + 0xFF],)], "ids array<int>"
    )
    assert [
        row[0]
        for row in ids_df.select(decode_pieces(F.col("ids"), model_file)).collect()
    ] == [None, "", "", "�"]


def test_empty_input_returns_no_rows(documents, model_file):
    assert sample_segmentations(documents([]), model_file).collect() == []


def test_job_on_sample_data(spark, sample_data):
    result_df = segment_documents(spark, str(sample_data / "sf0.001"))
    assert result_df.agg(
        F.bool_and("round_trip"), F.count_distinct("doc_id"), F.max("rank")
    ).first() == (True, 200, 2)
