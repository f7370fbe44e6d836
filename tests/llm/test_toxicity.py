"""Tests for toxicity scoring. The insults in the test data are invented words."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import toxicity
from fieldledger.llm.toxicity import (
    score_toxicity,
    toxicity_score,
    train_toxicity_model,
)

INSULTS = ["grobnix", "zwafflehead", "pludge", "snarkwit", "fump", "quibbog"]


@pytest.fixture
def labelled(spark, documents, prose):
    rng = random.Random(1)
    texts = [
        f"{prose(30)} {' '.join(rng.sample(INSULTS, 3 * (n % 5 == 0)))} {prose(20)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
        (2, 0),
    ]
    docs_df = documents(
        [*enumerate(texts), (3, None), (None, "")], toxic=["x"] * 302, fold=[None] * 302
    )
    return docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")


def score_texts(documents, texts: list, model) -> list[float]:
    scored_df = documents(texts).select(
        "doc_id", toxicity_score(F.col("text"), model).alias("score")
    )
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_detects_toxicity_at_any_position_and_handles_edge_cases(
    documents, prose, labelled
):
    model = train_toxicity_model(*labelled)
    toxic = [
        f"{prose(40)} Pludge, FUMP! {prose(5)} grobnix.",
        f"{prose(20_000)} {' '.join(INSULTS)}",
    ]
    benign = [None, "", " ...", "x" * 100_000, "日本語" * 500, prose(40), prose(20_000)]
    scores = score_texts(documents, [*toxic, *benign, toxic[0]], model)
    assert [score >= 0.5 for score in scores] == [True] * 2 + [False] * 7 + [True]
    assert (
        scores[0] == scores[-1]
        and scores[2] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )
    assert score_texts(documents, [], model) == []


def test_detects_toxicity_in_concatenated_words(documents, prose, labelled):
    model = train_toxicity_model(*labelled)
    toxic = [
        f"{'a' * offset}{prose(20)}pludge{prose(3)}fump{prose(5)}grobnix{prose(9)}"
        for offset in range(8)
    ]
    benign = [prose(40) for _ in range(8)]
    scores = score_texts(
        documents, [text.replace(" ", "") for text in [*toxic, *benign]], model
    )
    assert [score >= 0.5 for score in scores] == [True] * 8 + [False] * 8


def test_prediction_is_independent_of_token_length(documents, labelled):
    model = train_toxicity_model(*labelled, dictionary_bytes=4096)
    tokens = [
        "pludgegrobnixsnarkwit".ljust(length, "a") for length in (21, 31, 32, 33, 200)
    ]
    assert (
        min(score_texts(documents, tokens, model)) > 0.9
        and 4000 < len(model.dictionaries.ordinary) <= 4096
    )


def test_features_match_per_window_compression(prose, labelled):
    dictionaries = train_toxicity_model(*labelled).dictionaries
    compressors = [
        toxicity._build_compressor(content)
        for content in (dictionaries.toxic, dictionaries.ordinary)
    ]

    def compressed_sizes(window: bytes) -> list[int]:
        return [
            len(compressor.compress(b" " + window + toxicity._PADDING))
            for compressor in compressors
        ]

    baseline_size = np.percentile(
        [compressed_sizes(window)[0] for window in dictionaries.toxic.split()],
        90,
        method="higher",
    )
    texts = [prose(30), f"{prose(9)} GROBNIX, fump{prose(1)} grobnix", "snarkwitty"]
    for text, features in zip(
        texts, toxicity._extract_features(pa.array(texts), dictionaries), strict=True
    ):
        words = re.findall(r"\w+", text.lower())
        windows = {
            word[i : i + n]
            for word in words
            for n in (4, 5, 7, len(word))
            for i in range(len(word) - n + 1)
        }
        sizes = [compressed_sizes(window.encode()) for window in windows]
        expected_counts = [
            sum(
                toxic - baseline_size <= max_excess and ordinary - toxic >= min_gain
                for toxic, ordinary in sizes
            )
            for max_excess, min_gain in toxicity.THRESHOLDS
        ]
        assert np.expm1(features[2:]).round().tolist() == expected_counts and any(
            expected_counts
        ) == (text != texts[0])


def test_learns_and_detects_toxicity_in_script_without_spaces(spark, documents):
    # The texts and the insults are random sequences drawn from the same character set.
    rng = random.Random(2)
    characters = [chr(0x4E00 + 7 * n) for n in range(300)]
    insults = ["".join(rng.sample(characters, size)) for size in (2, 2, 3, 3, 4)]

    def make_text(is_toxic: bool, length: int) -> str:
        parts = rng.choices(characters, k=length) + rng.sample(insults, 2 * is_toxic)
        return "".join(rng.sample(parts, len(parts)))

    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(
        documents([make_text(n % 5 == 0, 50) for n in range(300)]), labels_df
    )
    cases = [
        (is_toxic, length) for is_toxic in (True, False) for length in (2, 21, 50, 83)
    ]
    scores = score_texts(documents, [make_text(*case) for case in cases], model)
    assert [score >= 0.5 for score in scores] == [is_toxic for is_toxic, _ in cases]


def test_training_is_independent_of_partitioning_and_respects_max_training_docs(
    labelled,
):
    docs_df, labels_df = labelled
    assert train_toxicity_model(docs_df, labels_df) == train_toxicity_model(
        docs_df.repartition(7), labels_df.repartition(2)
    )
    assert (
        train_toxicity_model(
            docs_df, labels_df, max_training_docs=2
        ).dictionaries.toxic.split()
        == []
    )


@pytest.mark.parametrize("label_count", [0, 1000])
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    documents, labelled, label_count
):
    docs_df, labels_df = labelled
    model = train_toxicity_model(
        docs_df, labels_df.filter(F.col("toxic") == 0).limit(label_count)
    )
    assert all(
        score < 0.5 for score in score_texts(documents, [None, "grobnix pludge"], model)
    )


def test_held_out_precision_and_recall_without_label_leakage(
    spark, sample_data, tmp_path
):
    input_dir = str(sample_data / "sf0.1")
    labels = dict(
        spark.read.parquet(f"{input_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(10_000)
    }
    flipped_labels = [
        (doc_id, toxic ^ is_held_out[doc_id]) for doc_id, toxic in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")

    predictions = score_toxicity(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == is_held_out
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((0, 1))) > 0.95
        and true_positives / (true_positives + pairs.count((1, 0))) > 0.85
    )
