"""Hard negative mining: find rows with a different label that score almost as high against an anchor as its positives.

Each vector is split into segments, summarised by their mean and standard deviation. Over a segment of length L, the
inner product of two vectors is bounded by L * mean_a * mean_b +/- L * std_a * std_b. Pairs whose bounds fall outside
a search's current score range are pruned, the rest are bounded again on finer segments, and only the remaining
candidates are scored exactly. The result is identical to a brute-force search.

Anchors and rows are compared in tiles of bounded size, regardless of skew in labels or vectors.
"""

from collections.abc import Iterator
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.vectors import (
    filter_and_pad_vectors,
    has_integer_elements,
    to_matrix,
)
from fieldledger.operators.dedupe import first_per_key, top_n_per_key
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.staging import stage

# Approximate number of vector components per tile, on the anchor side and the row side.
ANCHOR_COMPONENTS = 1 << 19
ROW_COMPONENTS = 1 << 21
# Number of subsegments each segment is split into at the next level.
FAN_OUT = 4
_ANCHORS_AT_ONCE = 256
_ROWS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 4096
# Approximate per-pair cost of computing bounds for a sparse list of pairs, relative to a dense matrix product.
_SPARSE_PAIR_COST = 32
# Integer scores below this limit are exact, even after multiplication by a percentage.
_MAX_SCORE = 2.0**53


class SegmentStats(NamedTuple):
    """Segment means and standard deviations for one level, scaled by the square root of the segment length."""

    means: np.ndarray
    deviations: np.ndarray


class Block(NamedTuple):
    """A batch of vectors with their segment statistics, ordered from coarsest to finest level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[SegmentStats]

    def part(self, rows: slice) -> "Block":
        levels = [
            SegmentStats(level.means[rows], level.deviations[rows])
            for level in self.levels
        ]
        return Block(
            self.ids[rows],
            self.labels[rows],
            self.vectors[rows],
            self.norms[rows],
            levels,
        )


def compute_segment_stats(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
) -> Block:
    """Compute segment statistics at each level, from whole vectors down to segments of two components."""
    floats = vectors.astype(np.float64)
    dimensions = vectors.shape[1]
    max_segments = max(dimensions // 2, 1)
    levels = []
    for segments in [
        *takewhile(lambda n: n < max_segments, (FAN_OUT**level for level in count())),
        max_segments,
    ]:
        starts = np.arange(segments) * dimensions // segments
        lengths = np.diff(starts, append=dimensions)
        means = np.add.reduceat(floats, starts, axis=1) / lengths
        sum_squares = np.add.reduceat(
            (floats - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(SegmentStats(means * np.sqrt(lengths), np.sqrt(sum_squares)))
    norms = np.linalg.norm(floats, axis=1)
    if vectors.dtype.kind == "i" and norms.max() ** 2 >= _MAX_SCORE:
        raise OverflowError(
            "Integer vectors this long have no exact scores; give them as doubles"
        )
    return Block(ids, labels, vectors, norms, levels)


def _pairwise_dot_products(
    one: np.ndarray, other: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    batches = (
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, len(left) or 1, _PAIRS_AT_ONCE)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", one[left[batch]], other[right[batch]])
            for batch in batches
        ]
    )


def find_candidate_pairs(
    anchors: Block,
    rows: Block,
    allowed: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of allowed pairs whose score bounds overlap the anchor's [lower, upper] range at every level."""
    tolerance = 1e-10 * anchors.norms * rows.norms.max()
    lower = lower - tolerance
    upper = upper + tolerance
    mask = allowed & (lower <= upper)[:, None]
    for anchor_stats, row_stats in zip(anchors.levels, rows.levels, strict=True):
        if np.count_nonzero(mask) * _SPARSE_PAIR_COST > mask.size:
            centre = anchor_stats.means @ row_stats.means.T
            margin = anchor_stats.deviations @ row_stats.deviations.T
            mask &= (centre + margin >= lower[:, None]) & (
                centre - margin <= upper[:, None]
            )
        else:
            left, right = np.nonzero(mask)
            centre, margin = (
                _pairwise_dot_products(*stats, left, right)
                for stats in zip(anchor_stats, row_stats, strict=True)
            )
            mask[left, right] = (centre + margin >= lower[left]) & (
                centre - margin <= upper[left]
            )
    return np.nonzero(mask)


def _growing_slices(size: int) -> Iterator[slice]:
    """Yield slices of increasing size, starting small because pruning needs earlier results to set a threshold."""
    start = 0
    while start < size:
        end = start + min(max(start, 32), _ROWS_AT_ONCE)
        yield slice(start, end)
        start = end


def top_k_in_ranges(
    anchors: Block,
    rows: Block,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
    same_label: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `k` rows per search as arrays of search indices, row ids and scores.

    `lower` and `upper` hold each anchor's score ranges, one column per search. Searches are indexed in row-major
    order, and unused columns are padded with empty ranges. Self-matches are excluded.
    """
    cutoffs = lower.astype(np.float64)
    width = lower.shape[1]
    is_active = lower <= upper
    max_scores = np.where(is_active, upper, -np.inf).max(axis=1)
    search_ids, ids, scores = np.zeros(0, np.int64), rows.ids[:0], rows.vectors[:0, 0]
    for batch in map(rows.part, _growing_slices(len(rows.ids))):
        allowed = ((anchors.labels[:, None] == batch.labels) == same_label) & (
            anchors.ids[:, None] != batch.ids
        )
        left, right = find_candidate_pairs(
            anchors,
            batch,
            allowed,
            np.where(is_active, cutoffs, np.inf).min(axis=1),
            max_scores,
        )
        pair_scores = _pairwise_dot_products(
            anchors.vectors, batch.vectors, left, right
        )
        pair_idx, col_idx = np.nonzero(
            (cutoffs[left] <= pair_scores[:, None])
            & (pair_scores[:, None] <= upper[left])
        )

        search_ids = np.append(search_ids, left[pair_idx] * width + col_idx)
        ids, scores = np.append(ids, batch.ids[right[pair_idx]]), np.append(
            scores, pair_scores[pair_idx]
        )
        order = np.lexsort((ids, -scores, search_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            search_ids[order], search_ids[order]
        )
        kth_idx = order[ranks == k - 1]
        cutoffs.flat[search_ids[kth_idx]] = scores[kth_idx]
        search_ids, ids, scores = (
            values[order[ranks < k]] for values in (search_ids, ids, scores)
        )
    return search_ids, ids, scores


def _search_tiles(
    anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, score_type: str
) -> DataFrame:
    """Return the top `k` rows, with `score` and `rank`, for each score range in the anchors' `searches` column.

    On both inputs, `anchor_blocks` and `row_blocks` give the number of blocks each `group` is partitioned into. Rows
    are only compared within a group.
    """
    dtype = np.int64 if score_type == "long" else np.float64

    def search_tile(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        results = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, dtype)]]
        if anchor_table.num_rows and row_table.num_rows:
            anchor_block, row_block = (
                compute_segment_stats(
                    table["vec_id"].to_numpy(),
                    table["label"].to_numpy(),
                    to_matrix(table["vector"], dtype),
                )
                for table in (anchor_table, row_table)
            )
            search_lists = anchor_table["searches"].combine_chunks()
            search_counts = search_lists.value_lengths().to_numpy()
            is_used = np.arange(search_counts.max()) < search_counts[:, None]
            names, lower, upper = (
                np.full(is_used.shape, fill_value)
                for fill_value in (0, np.inf, -np.inf)
            )
            names[is_used], lower[is_used], upper[is_used] = (
                search_lists.flatten().flatten()
            )
            for start in range(0, anchor_table.num_rows, _ANCHORS_AT_ONCE):
                span = slice(start, start + _ANCHORS_AT_ONCE)
                batch = anchor_block.part(span)
                search_ids, ids, scores = top_k_in_ranges(
                    batch, row_block, lower[span], upper[span], k, same_label
                )
                results.append(
                    [
                        batch.ids[search_ids // is_used.shape[1]],
                        names[span].flat[search_ids],
                        ids,
                        scores,
                    ]
                )
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["anchor_id", "name", "vec_id", "score"],
        )

    def assign_tiles(
        df: DataFrame, block_col: str, other: str, *columns: str
    ) -> DataFrame:
        block_id = F.pmod(
            F.xxhash64(F.lit(block_col), "vec_id"), F.col(f"{block_col}s")
        ).alias(block_col)
        other_block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)
        ).alias(other)
        replicated_df = df.select(
            "group", block_id, other_block_ids, "vec_id", "label", "vector", *columns
        )
        # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
        return replicated_df.toDF(*replicated_df.columns)

    tile_keys = ["group", "anchor_block", "row_block"]
    anchor_tiles = assign_tiles(
        anchors, "anchor_block", "row_block", "searches"
    ).groupBy(*tile_keys)
    row_tiles = assign_tiles(rows, "row_block", "anchor_block").groupBy(*tile_keys)
    matches_df = anchor_tiles.cogroup(row_tiles).applyInArrow(
        search_tile, f"anchor_id long, name long, vec_id long, score {score_type}"
    )
    return top_n_per_key(
        matches_df, ["anchor_id", "name"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _block_counts() -> dict[str, Column]:
    size = F.size("vector").cast("long")
    return {
        "anchor_blocks": F.ceil(
            F.sum(F.when(F.col("is_anchor"), size)) / ANCHOR_COMPONENTS
        ),
        "row_blocks": F.ceil(F.sum(size) / ROW_COMPONENTS),
    }


def _build_search_range(name: Column, lower: Column, upper: Column) -> Column:
    return F.struct(
        name.cast("long").alias("name"),
        lower.cast("double").alias("least"),
        upper.cast("double"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
) -> DataFrame:
    """Find each anchor's top same-label positives and, for each, the top different-label negatives scoring below it.

    `vectors` must have `vec_id`, an integer `label` and `embedding`; `is_anchor` selects the anchor rows. The score is
    the inner product with the anchor, which is exact for integer vectors. Rows are ranked by descending score, with
    ties broken by smallest id. A negative must score between `min_percent` and `max_percent` of its positive's score,
    since anything higher is likely a mislabelled positive.

    Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and `negative_score`. There
    may be fewer positives or negatives than requested, and a positive that scores below 0 has no negatives.

    Rows are dropped if the id, label or vector is null, or the vector contains a null or non-finite component. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. Other columns are
    ignored, and empty input produces an empty result.
    """
    if min(num_positives, num_negatives) < 1 or not 0 <= min_percent < max_percent:
        raise ValueError(
            "Ask for at least one positive and one negative, and for a rising range of percentages"
        )
    score_type = "long" if has_integer_elements(vectors, "embedding") else "double"
    labelled_df = vectors.filter(F.isnotnull("vec_id") & F.isnotnull("label")).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.when(F.size("embedding") == 0, F.array(F.lit(0)))
        .otherwise(F.col("embedding"))
        .alias("vector"),
        F.ifnull(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    deduped_df = first_per_key(
        filter_and_pad_vectors(labelled_df, "vector"),
        ["vec_id"],
        ["label", "vector", "is_anchor"],
    )
    staged = stage(deduped_df, _block_counts())

    label_blocks_df = staged.rows.groupBy("label").agg(
        *(agg.alias(name) for name, agg in _block_counts().items())
    )
    anchor_labels_df = label_blocks_df.filter(F.col("anchor_blocks") > 0)
    by_label_df = join_lookup_adaptive(
        staged.rows, anchor_labels_df, "label", spread_by="vec_id", how="inner"
    )
    by_label_df = by_label_df.withColumn("group", F.col("label"))
    unbounded_range = F.array(
        _build_search_range(F.lit(0), F.lit(-np.inf), F.lit(np.inf))
    )
    anchors_df = by_label_df.filter(F.col("is_anchor")).withColumn(
        "searches", unbounded_range
    )
    positives_df = _search_tiles(
        anchors_df, by_label_df, num_positives, True, score_type
    ).filter(F.col("score") >= 0)
    pairs_df = stage(
        positives_df.select(
            "anchor_id",
            F.col("vec_id").alias("name"),
            F.col("score").alias("positive_score"),
        )
    ).rows

    lower, upper = (
        F.col("positive_score") * percent for percent in (min_percent, max_percent)
    )
    if score_type == "long":
        lower = F.call_function("div", lower + 99, F.lit(100))
        upper = F.call_function("div", upper, F.lit(100))
    else:
        lower, upper = lower / 100, upper / 100
    searches = F.collect_list(_build_search_range(F.col("name"), lower, upper)).alias(
        "searches"
    )
    ranges_df = pairs_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(searches)
    block_counts = {
        name: F.lit(num_blocks or 1).cast("long")
        for name, num_blocks in staged.figures.items()
    }
    all_rows_df = staged.rows.withColumns(block_counts | {"group": F.lit(0)})
    anchors_df = all_rows_df.filter(F.col("is_anchor")).join(ranges_df, "vec_id")
    return (
        _search_tiles(anchors_df, all_rows_df, num_negatives, False, score_type)
        .join(pairs_df, ["anchor_id", "name"])
        .select(
            "anchor_id",
            F.col("name").alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def mine_embeddings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, every: int = 50
) -> DataFrame:
    """Mine training triplets from all embeddings, using rows whose id is divisible by `every` as anchors."""
    embeddings_df = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    triplets_df = mine_hard_negatives(
        embeddings_df, is_anchor=F.col("vec_id") % every == 0
    )
    if output_dir:
        triplets_df.write.parquet(f"{output_dir}/hard_negatives.parquet")
    return triplets_df
