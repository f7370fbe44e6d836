"""Compression-based toxicity classification using two Zstandard dictionaries.

The toxic dictionary holds terms specific to toxic documents, and the ordinary dictionary holds the most frequent terms
in non-toxic documents. A text window is flagged if it compresses almost perfectly with the first and clearly worse with
the second. Abuse is typically a few words in otherwise benign text, so windows are short: in multi-word windows the
compression gain is lost in noise. Windows are whole words plus overlapping character n-grams, which catch terms in
words that are run together.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.texts import (
    Chunks,
    to_binary_array,
    split_into_chunks,
    flatten_to_bytes,
    release_memory,
    with_memory_release,
    row_ranges,
)
from fieldledger.operators.staging import stage

# Sliding window sizes, in characters. These match short words and word stems inside longer tokens.
SPACED_SCRIPT_WINDOW_SIZES = (4, 5, 7)
UNSPACED_SCRIPT_WINDOW_SIZES = (1, 2, 3)
# Per-window thresholds in bytes: (max excess over a perfect match with the toxic dictionary, min gain over the ordinary
# dictionary). Calibration fits a weight to the number of a text's windows that pass each pair.
THRESHOLDS = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (1, 4), (2, 3), (3, 3)]
# Candidate minimum evidence for a toxic entry. Low values suit small samples but are reached by chance in large ones.
EVIDENCE_LEVELS = (2, 3)
NUM_FOLDS = 3
# A text produces up to three windows per byte, all of which are held in memory at once.
_BATCH_BYTES = 1 << 20
# A task caches results for this many of the first windows it sees, so common windows are compressed only once.
_MAX_CACHED_WINDOWS = 1 << 18
# Unicode ranges for Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese, with full-width forms and punctuation.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x2E80, 0xA000),
    (0xF900, 0xFB00),
    (0xFF00, 0xFFF0),
    (0x20000, 0x40000),
]
# Zstandard does not search for matches in the last bytes of its input, and stores very short inputs uncompressed.
_PADDING = b" " + b"\x01" * 32
_SPACE = ord(" ")
_EMPTY_WINDOWS = pa.array([], pa.large_binary())
_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights that map flagged-window counts to a probability."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]


def _extract_run_windows(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all windows and their source token indices. No window spans both spaced and unspaced scripts."""
    data, offsets = flatten_to_bytes(tokens)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    token_ids = np.repeat(
        np.arange(len(tokens)), np.diff(np.searchsorted(char_offsets, offsets))
    )
    is_unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), code_points, side="right")
        % 2
        == 1
    )
    is_spaced = ~is_unspaced & (code_points != _SPACE)
    is_segment_start = (
        np.diff(3 * token_ids + is_spaced + 2 * is_unspaced, prepend=-1) != 0
    )
    segment_ids = np.cumsum(is_segment_start)
    segment_starts = np.flatnonzero(is_segment_start)

    # Each split yields contiguous, non-overlapping candidates, so only valid windows need to be copied.
    splits = [(np.append(segment_starts, len(code_points)), is_spaced[segment_starts])]
    for sizes, in_script in (
        (SPACED_SCRIPT_WINDOW_SIZES, is_spaced),
        (UNSPACED_SCRIPT_WINDOW_SIZES, is_unspaced),
    ):
        for size in sizes if in_script.any() else ():
            for bounds in (
                np.arange(shift, len(char_offsets), size)
                for shift in range(min(size, len(char_offsets)))
            ):
                splits.append(
                    (
                        bounds,
                        in_script[bounds[:-1]]
                        & (segment_ids[bounds[:-1]] == segment_ids[bounds[1:] - 1]),
                    )
                )
    windows = [
        to_binary_array(data, char_offsets[bounds]).filter(is_valid)
        for bounds, is_valid in splits
    ]
    return pa.concat_arrays(windows), np.concatenate(
        [token_ids[bounds[:-1][is_valid]] for bounds, is_valid in splits]
    )


def _extract_windows(texts: pa.Array, cached: pa.Array = _EMPTY_WINDOWS) -> Chunks:
    """Return the dictionary-encoded windows of each lowercased text. New windows are numbered after the `cached` ones."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = _WORD_BYTES[data]
    tokens = split_into_chunks(data, offsets, data == _SPACE)
    windows, token_ids = _extract_run_windows(tokens.distinct)
    encoded = pa.concat_arrays([cached, windows]).dictionary_encode()
    order = np.argsort(token_ids, kind="stable")
    token_offsets = np.searchsorted(
        token_ids[order], np.arange(len(tokens.distinct) + 1)
    )
    codes = pa.LargeListArray.from_arrays(
        token_offsets, encoded.indices.take(order + len(cached))
    ).take(tokens.codes)
    return Chunks(
        encoded.dictionary,
        codes.flatten().to_numpy(),
        codes.offsets.to_numpy()[tokens.bounds],
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Large hash tables keep every dictionary word matchable; faster settings lose some to hash collisions.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\x00" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_features(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> np.ndarray:
    """Return per-text features: an intercept, log length, and the log count of distinct windows passing each threshold."""
    toxic = _build_compressor(dictionaries.toxic)
    ordinary = _build_compressor(dictionaries.ordinary)
    toxic_entries = [b" " + word + _PADDING for word in dictionaries.toxic.split()]
    baseline = int(
        np.percentile(
            [len(toxic.compress(window)) for window in toxic_entries] or [0],
            90,
            method="higher",
        )
    )
    max_excess, min_gain = np.array(THRESHOLDS).T

    def check_thresholds(words: pa.Array) -> np.ndarray:
        windows = [
            b" " + word + _PADDING for word in words.to_numpy(zero_copy_only=False)
        ]
        toxic_size = np.fromiter(
            map(len, map(toxic.compress, windows)), np.int64, len(windows)
        )
        # Windows that compress poorly with the toxic dictionary fail every threshold, so skip the second compression.
        candidates = np.flatnonzero(toxic_size - baseline <= max_excess.max())
        gain = (
            np.array([len(ordinary.compress(windows[i])) for i in candidates], np.int64)
            - toxic_size[candidates]
        )
        flags = np.zeros((len(windows), len(THRESHOLDS)), bool)
        flags[candidates] = (
            (toxic_size[candidates] - baseline)[:, None] <= max_excess
        ) & (gain[:, None] >= min_gain)
        return flags

    features, cached, flags = (
        [np.zeros((0, len(THRESHOLDS) + 2))],
        _EMPTY_WINDOWS,
        check_thresholds(_EMPTY_WINDOWS),
    )
    for row_slice in row_ranges(texts, _BATCH_BYTES):
        chunks = _extract_windows(texts[row_slice], cached)
        flags = np.concatenate(
            [flags[: len(cached)], check_thresholds(chunks.distinct[len(cached) :])]
        )
        cached = chunks.distinct[:_MAX_CACHED_WINDOWS]

        flagged_positions = np.flatnonzero(flags.any(axis=1)[chunks.codes])
        text_ids = np.searchsorted(chunks.bounds, flagged_positions, side="right") - 1
        text_ids, flagged_codes = np.unique(
            np.stack([text_ids, chunks.codes[flagged_positions]]), axis=1
        )
        counts = np.zeros((len(chunks.bounds) - 1, len(THRESHOLDS)))
        np.add.at(counts, text_ids, flags[flagged_codes])
        log_length = np.log1p(np.diff(chunks.bounds) / 100)
        features.append(
            np.column_stack([np.ones_like(log_length), log_length, np.log1p(counts)])
        )
    return np.concatenate(features)


def _predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression using damped Newton steps.

    Two synthetic empty texts labelled non-toxic act as a prior that a text without evidence is not toxic.
    """
    empty_example = np.eye(1, features.shape[1])
    features = np.concatenate([features, empty_example, empty_example])
    labels = np.append(labels, [0, 0])
    penalty = np.diag([0.01] + [0.3] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _predict_probability(features, weights)
        hessian = (
            features.T @ (features * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def _distinct_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in row_ranges(batch["text"], _BATCH_BYTES):
            chunks = _extract_windows(batch["text"][row_slice])
            distinct_codes = [
                np.unique(chunks.codes[start:end])
                for start, end in pairwise(chunks.bounds)
            ]
            codes = pa.array(distinct_codes, pa.list_(pa.int32()))
            windows = pa.ListArray.from_arrays(
                codes.offsets, chunks.distinct.cast(pa.binary()).take(codes.values)
            )
            yield batch[row_slice].drop_columns("text").append_column(
                "windows", windows
            )


def _train_dictionaries(
    counts_df: DataFrame, folds: list[int], max_bytes: int
) -> list[CompressionDictionaries]:
    """Build dictionaries for each of the `EVIDENCE_LEVELS` from per-class document frequencies in the given folds."""
    toxic_freq, ordinary_freq = (
        sum(F.col(f"{label}_{fold}") for fold in folds)
        for label in ("toxic", "ordinary")
    )
    # Each ordinary text containing a window offsets three toxic ones.
    scored_df = counts_df.select(
        "window",
        ordinary_freq.alias("ordinary"),
        (toxic_freq - 3 * ordinary_freq).alias("evidence"),
    )
    is_toxic_term = F.col("evidence") >= min(EVIDENCE_LEVELS)
    is_ordinary_term = (F.col("ordinary") > 0) & ~is_toxic_term

    def collect_top_windows(
        condition: Column, weight_col: str
    ) -> list[tuple[bytes, int]]:
        """Collect the top windows by weight. Entries take at least two bytes, so at most `max_bytes // 2` can fit."""
        top_df = (
            scored_df.filter(condition & (F.length("window") < max_bytes))
            .orderBy(F.desc(weight_col), "window")
            .limit(max_bytes // 2)
        )
        return list(
            zip(
                *top_df.select("window", weight_col).toArrow().to_pydict().values(),
                strict=True,
            )
        )

    def pack_windows(ranked: list[tuple[bytes, int]], min_weight: int) -> bytes:
        windows = [window for window, weight in ranked if weight >= min_weight]
        num_entries = np.searchsorted(
            np.cumsum([len(window) + 1 for window in windows]), max_bytes
        )
        # Matches near the end of a dictionary are cheapest to encode, so the top-ranked windows go last.
        return b" ".join([b"", *reversed(windows[:num_entries]), b""])

    toxic = collect_top_windows(is_toxic_term, "evidence")
    ordinary = collect_top_windows(is_ordinary_term, "ordinary")
    return [
        CompressionDictionaries(pack_windows(toxic, level), pack_windows(ordinary, 1))
        for level in EVIDENCE_LEVELS
    ]


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_training_docs: int = 20_000,
    dictionary_bytes: int = 65_536,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_training_docs` labelled documents, sampled by a hash of their id.

    `labels_df` has `doc_id` and `toxic` (0 or 1). Most near duplicates are removed so that their rare words are not
    mistaken for toxic terms. The evidence level is selected, and the threshold weights are fitted, on out-of-fold
    features. Each dictionary holds the top-ranked windows of its class, up to `dictionary_bytes`.

    Rows with a null id or label are ignored, and an id with conflicting labels is treated as toxic. Null texts are
    treated as empty. If there are no toxic examples, the model classifies nothing as toxic.
    """
    sampled_labels_df = (
        labels_df.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_docs)
    )
    # Deduplicate on a MinHash sketch: near duplicates usually share their smallest word-bigram hashes.
    words = F.split("text", " ")
    bigram_hashes = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.xxhash64(left, right),
    )
    sample_df = stage(
        docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy(
            F.slice(F.sort_array(F.array_distinct(bigram_hashes)), 1, 2).alias(
                "sketch"
            ),
            "toxic",
        )
        .agg(F.min("text").alias("text"))
        .select(
            F.pmod(F.xxhash64("sketch"), F.lit(NUM_FOLDS)).alias("fold"),
            "toxic",
            "text",
        )
    ).rows

    doc_freq_aggs = [
        F.count_if((F.col("fold") == fold) & (F.col("toxic") == value)).alias(
            f"{label}_{fold}"
        )
        for fold in range(NUM_FOLDS)
        for value, label in enumerate(["ordinary", "toxic"])
    ]

    counts_df = stage(
        sample_df.mapInArrow(
            with_memory_release(_distinct_windows),
            "fold long, toxic int, windows array<binary>",
        )
        .select("fold", "toxic", F.explode("windows").alias("window"))
        .groupBy("window")
        .agg(*doc_freq_aggs)
    ).rows
    training_folds = [
        [other for other in range(NUM_FOLDS) if other != fold]
        for fold in range(NUM_FOLDS)
    ]
    fold_dictionaries = [
        _train_dictionaries(counts_df, folds, dictionary_bytes)
        for folds in training_folds
    ]

    def extract_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, candidates in enumerate(fold_dictionaries):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                stacked = np.hstack(
                    [
                        _extract_features(fold_batch["text"], dictionaries)
                        for dictionaries in candidates
                    ]
                )
                features = pa.array(list(stacked), pa.list_(pa.float64()))
                yield pa.record_batch(
                    {"toxic": fold_batch["toxic"], "features": features}
                )

    examples = sorted(
        sample_df.mapInArrow(
            with_memory_release(extract_out_of_fold_features),
            "toxic int, features array<double>",
        ).collect()
    )
    is_toxic = np.array([example.toxic for example in examples])
    features = np.reshape(
        [example.features for example in examples],
        (-1, len(EVIDENCE_LEVELS), len(THRESHOLDS) + 2),
    )
    scored_models = []
    for level, dictionaries in enumerate(
        _train_dictionaries(counts_df, list(range(NUM_FOLDS)), dictionary_bytes)
    ):
        weights = _fit_logistic_regression(features[:, level], is_toxic)
        squared_error = (
            (_predict_probability(features[:, level], weights) - is_toxic) ** 2
        ).sum()
        scored_models.append(
            (squared_error, level, ToxicityModel(dictionaries, tuple(weights.tolist())))
        )
    return min(scored_models)[-1]


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, using all of its windows without truncation.

    The score depends only on the text, so identical texts get the same score. A null text is scored as an empty one,
    which has no flagged windows.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, model.dictionaries)
        release_memory()
        return pa.array(_predict_probability(features, np.array(model.weights)))

    return score_udf(text)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def score_toxicity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model without the holdout labels and use it to score every document."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    model = train_toxicity_model(
        docs_df, labels_df.filter(~is_held_out(F.col("doc_id")))
    )

    scores_df = docs_df.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    if output_dir:
        scores_df.write.parquet(f"{output_dir}/toxicity.parquet")
    return scores_df
