"""Approximate nearest neighbour search using shifted Hilbert curves.

Each curve sorts the vectors after its own random projection and shift, so neighbours that are far apart on one curve
are likely to be close on another. A query's candidates are the points in a window around its position on each curve.
Candidates are deduplicated across curves before being ranked by exact distance, so each pair is scored only once. The
window size is calibrated against a brute-force search on a small sample of queries.

Each vector is stored in one block, a range of the first curve, together with its positions on all curves. A join on
positions alone finds the blocks that a query's windows may overlap, and the query is routed only to those blocks.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.vectors import filter_and_pad_vectors, to_matrix
from fieldledger.operators.dedupe import top_n_per_key
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.ordering import add_global_row_number
from fieldledger.operators.staging import stage

CURVE_DIMENSIONS = 16
CURVE_BITS = 8
# Approximate number of vector components and positions per block. A task holds one block in memory at a time and
# streams that block's queries.
BLOCK_VALUES = 1 << 20
_NEIGHBOUR_SCHEMA = "query long, point long, score double, ids array<long>, gap long"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Return each row's Hilbert curve index as bytes, for a grid of up to 256 cells per axis.

    Implements Skilling's transform, vectorised over all rows.
    """
    axes = cells.T.astype(np.uint8)
    levels = [np.uint8(1 << level) for level in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[0])
    for level in levels:
        flip_mask ^= np.where((axes[-1] & level) > 0, level - 1, 0)
    key_bits = np.unpackbits((axes ^ flip_mask).T[:, None, :], axis=1)[:, 8 - bits :]
    return np.packbits(key_bits.reshape(len(cells), -1), axis=1)


class _Block:
    """In-memory index of a block's points, their vectors and their sort order on each curve."""

    def __init__(self, points: pa.Table):
        self.names = points["point"].to_numpy()
        self.ids = points["ids"]
        self.vectors = to_matrix(points["vector"])
        self.positions = to_matrix(points["positions"], np.int64)
        self.norms = (self.vectors**2).sum(axis=1)
        self.orders = np.argsort(self.positions.T, axis=1)
        self.sorted_positions = np.take_along_axis(
            self.positions.T, self.orders, axis=1
        )

    def within(self, positions: np.ndarray, window: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the distinct indices of the rows within `window` positions of it on any curve."""
        limits = np.stack([positions - window, positions + window + 1], axis=2)
        bounds = np.stack(
            [
                np.searchsorted(curve, limits[:, i])
                for i, curve in enumerate(self.sorted_positions)
            ],
            1,
        )
        for ranges in bounds.tolist():
            is_candidate = np.zeros(len(self.names), bool)
            for order, (start, end) in zip(self.orders, ranges, strict=True):
                is_candidate[order[start:end]] = True
            yield np.flatnonzero(is_candidate)

    def nearest(
        self, query: np.ndarray, rows: np.ndarray, products: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Return the `count` nearest of `rows` and their distances, breaking ties by the smaller point id.

        Candidates are prefiltered using their inner `products` with the query, with a tolerance for rounding error.
        Exact distances are then computed for the remaining rows.
        """
        if len(rows) > count:
            approx = self.norms[rows] - 2 * products
            error = 1e-12 * (self.norms[rows] + query @ query)
            rows = rows[
                ~(approx - error > np.partition(approx + error, count - 1)[count - 1])
            ]
        distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        top_indices = np.lexsort((self.names[rows], distances))[:count]
        return rows[top_indices], distances[top_indices]

    def search(
        self, queries: pa.Table, count: int, window: int | None = None
    ) -> tuple[pa.Table, int]:
        """Return each query's `count` nearest points and the total number of pairs scored.

        Searches the whole block if `window` is None. A point's `gap` is its minimum distance from the query, in
        positions, over all curves.
        """
        vectors = to_matrix(queries["vector"])
        positions = to_matrix(queries["positions"], np.int64)
        if window is None:
            all_rows = np.arange(len(self.names))
            candidates = ((all_rows, products) for products in vectors @ self.vectors.T)
        else:
            rows_per_query = zip(vectors, self.within(positions, window), strict=True)
            candidates = (
                (rows, self.vectors[rows] @ query) for query, rows in rows_per_query
            )
        results = [
            (*self.nearest(query, rows, products, count), len(rows))
            for query, (rows, products) in zip(vectors, candidates, strict=True)
        ]
        rows, scores, pair_counts = zip(*results, strict=True)
        query_idx, rows = np.repeat(
            np.arange(len(rows)), list(map(len, rows))
        ), np.concatenate(rows)
        cols = {
            "query": queries["point"].take(query_idx),
            "point": self.names[rows],
            "score": np.concatenate(scores),
        }
        gaps = np.abs(self.positions[rows] - positions[query_idx]).min(axis=1)
        return pa.table(cols | {"ids": self.ids.take(rows), "gap": gaps}), sum(
            pair_counts
        )


def _split_unique_and_duplicates(
    rows: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with unique and duplicate keys. When duplicates are rare, only the keys are shuffled."""
    duplicate_keys = (
        rows.groupBy(key)
        .agg(F.count("*").alias("repeats"))
        .filter(F.col("repeats") > 1)
    )
    flagged = join_lookup_adaptive(rows, duplicate_keys, key, spread_by)
    return flagged.filter(F.isnull("repeats")).drop("repeats"), flagged.filter(
        F.isnotnull("repeats")
    ).drop("repeats")


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the greatest `vector` per `vec_id` and add its `digest`. `asked` is true if any of its rows is a query."""
    unique, duplicates = _split_unique_and_duplicates(
        rows, "vec_id", spread_by="vector"
    )
    merged = duplicates.groupBy("vec_id").agg(
        F.max("vector").alias("vector"), F.bool_or("asked").alias("asked")
    )
    return unique.unionByName(merged).withColumn(
        "digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    )


def _deduplicate_vectors(rows: DataFrame, max_ids: int) -> DataFrame:
    """Return one row per distinct vector, with up to `max_ids` of its smallest `ids`.

    `point` is the smallest of those ids, and `asked` is true if any duplicate is a query.
    """
    unique, duplicates = _split_unique_and_duplicates(
        rows, "digest", spread_by="vec_id"
    )
    query_flags = duplicates.groupBy("digest").agg(F.bool_or("asked").alias("asked"))
    merged = (
        top_n_per_key(duplicates, ["digest"], ["vec_id"], max_ids, "copy")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("point"),
            F.collect_list("vec_id").alias("ids"),
            F.first("vector").alias("vector"),
        )
        .join(query_flags, "digest")
    )
    return (
        unique.withColumn("ids", F.array("vec_id"))
        .withColumnRenamed("vec_id", "point")
        .unionByName(merged)
    )


def _compute_curve_positions(
    points: DataFrame, curves: int, sample_size: int, seed: int
) -> DataFrame:
    """Return each `point` with its `positions`, numbered consecutively across the curves. Only keys are sorted."""
    sample_df = points.orderBy(F.xxhash64(F.lit(seed), "point"), "point").limit(
        sample_size
    )
    sample = to_matrix(sample_df.select("vector").toArrow()["vector"])
    centre = sample.mean(axis=0)
    rng = np.random.default_rng(seed)
    projections = []
    for _ in range(curves):
        # Random linear combinations of the sample tend to align with the directions of highest variance.
        directions = np.linalg.qr(
            (sample - centre).T @ rng.normal(size=(len(sample), CURVE_DIMENSIONS))
        ).Q
        scale = ((sample - centre) @ directions).std() or 1.0
        projections.append((directions / scale, rng.uniform(size=directions.shape[1])))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = to_matrix(batch["vector"]) - centre
            for curve, (directions, shift) in enumerate(projections):
                unit_coords = (
                    (np.tanh(0.85 * centred @ directions) + 1) / 2 + shift
                ) / 2
                keys = hilbert_keys(
                    np.minimum(unit_coords * 2**CURVE_BITS, 2**CURVE_BITS - 1)
                )
                columns = {
                    "point": batch["point"],
                    "curve": pa.repeat(curve, len(batch)),
                }
                yield pa.record_batch(
                    columns | {"key": [key.tobytes() for key in keys]}
                )

    # Stage the keys: range partitioning samples its input first, which would otherwise compute them twice.
    keyed = stage(
        points.select("point", "vector").mapInArrow(
            add_keys, "point long, curve long, key binary"
        )
    )
    ordered, _ = add_global_row_number(keyed.rows, ["curve", "key", "point"], "number")
    return ordered.groupBy("point").agg(
        F.sort_array(F.collect_list("number")).alias("positions")
    )


def _estimate_window_size(
    points: DataFrame, k: int, recall: float, trial_queries: int
) -> int:
    """Estimate the window radius, in curve positions, needed to achieve `recall` on a sample of queries."""
    sample = (
        points.filter(F.col("asked"))
        .orderBy(F.xxhash64("point"), "point")
        .limit(trial_queries)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _Block(pa.table(batch)).search(sample, k + 1)[0].to_batches()

    # Safe to collect: at most `trial_queries * k` rows.
    gaps = (
        points.mapInArrow(brute_force_search, _NEIGHBOUR_SCHEMA)
        .withColumn("vec_id", F.explode("ids"))
        .filter(F.col("vec_id") != F.col("query"))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id")),
        )
        .filter(F.col("rank") <= k)
        .select("gap")
    )
    return int(
        np.quantile([row.gap for row in gaps.collect()] or [0], recall, method="higher")
    )


def _assign_query_blocks(points: DataFrame, window: int) -> DataFrame:
    """Map each query `point` to every `block` that its windows may overlap, using positions only.

    Positions are bucketed into cells of size `window`, so a window spans at most its own cell and the two adjacent.
    """
    cell = F.floor(F.col("position") / window)
    exploded = points.select(
        "point", "asked", "block", F.explode("positions").alias("position")
    )
    block_cells = exploded.select(cell.alias("cell"), "block").distinct()
    probes = exploded.filter(F.col("asked")).select(
        "point", F.explode(F.sequence(cell - 1, cell + 1)).alias("cell")
    )
    return probes.join(block_cells, "cell").select("point", "block").distinct()


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split sorted batches wherever `block` or `asked` changes, and yield each slice keyed by those two values."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_query = batch["asked"].to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero(
                (blocks[1:] != blocks[:-1]) | (is_query[1:] != is_query[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (blocks[start], is_query[start]), batch.slice(start, end - start)


def _search_blocks(
    points: DataFrame, window: int, count: int, measured: Accumulator | None
) -> DataFrame:
    """Find the `count` nearest points in each query's windows, per block. Each indexed vector is shuffled once."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_query), group in groupby(
            _split_batches_by_block(batches), key=lambda item: item[0]
        ):
            if not is_query:
                block = _Block(pa.Table.from_batches(batch for _, batch in group))
                continue
            for _, queries in group:
                neighbours, num_pairs = block.search(pa.table(queries), count, window)
                if measured is not None:
                    measured.add(num_pairs)
                yield from neighbours.to_batches()

    indexed = points.select(
        "block", F.lit(False).alias("asked"), "point", "vector", "positions", "ids"
    )
    queries = points.filter(F.col("asked")).select(
        "asked", "point", "vector", "positions"
    )
    df = indexed.unionByName(
        queries.join(_assign_query_blocks(points, window), "point"),
        allowMissingColumns=True,
    )
    return (
        df.repartition("block")
        .sortWithinPartitions("block", "asked")
        .mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    curves: int = 16,
    recall: float = 0.95,
    sample_size: int = 4096,
    trial_queries: int = 200,
    seed: int = 0,
    measured: Accumulator | None = None,
) -> DataFrame:
    """Find `k` approximate nearest neighbours by Euclidean distance for each row where `is_query` is true.

    `vectors` must have `vec_id` and `embedding` columns. All rows are indexed, and a query never matches itself.
    Projections are fitted on `sample_size` vectors, and the window is calibrated to achieve `recall` on `trial_queries`
    queries. Vectors without structure need a wide window. The number of pairs scored within the windows is added to the
    `measured` accumulator; tasks that are rerun are counted again.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact distance as `score`. Ties are broken by the smaller id,
    and a query with fewer than `k` candidates returns all of them. Identical vectors are indexed as a single point.

    Rows are dropped if the id is null, or the vector is null, all zero, or contains a null or non-finite component.
    Short vectors are zero-padded. For duplicate ids, the greatest vector is kept. Other columns are ignored, and empty
    input returns an empty result.
    """
    embedding = F.col("embedding")
    rows = vectors.filter(
        F.isnotnull("vec_id") & F.exists(embedding, lambda x: x != 0)
    ).select(
        F.col("vec_id").cast("long"),
        embedding.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    )
    rows = stage(
        _deduplicate_by_id(filter_and_pad_vectors(rows, "vector")),
        {"queries": F.count_if("asked")},
    )
    if not rows.figures["queries"]:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    # Ties are broken by the smaller id, so only the first `k + 1` ids of a duplicated vector can appear in a result.
    points = stage(
        _deduplicate_vectors(rows.rows, k + 1), {"dimensions": F.max(F.size("vector"))}
    )
    block_size = max(BLOCK_VALUES // (points.figures["dimensions"] + curves), 1)
    indexed = points.rows.drop("digest").join(
        _compute_curve_positions(points.rows, curves, sample_size, seed), "point"
    )
    indexed = stage(
        indexed.withColumn("block", F.floor(F.get("positions", 0) / block_size))
    ).rows
    window = max(k, _estimate_window_size(indexed, k, recall, trial_queries))

    candidates = _search_blocks(indexed, window, k + 1, measured)
    # Filtering on rank lets Spark prune each query's candidates before the shuffle.
    merged = (
        candidates.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("query").orderBy("score", "point")),
        )
        .filter(F.col("rank") <= k + 1)
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k + 1
            ).alias("nearest")
        )
    )
    queries = points.rows.filter(F.col("asked")).select(
        "digest", F.col("point").alias("query")
    )
    neighbour_lists = stage(merged.join(queries, "query")).rows
    query_ids = rows.rows.filter(F.col("asked")).select(
        "digest", F.col("vec_id").alias("query_id")
    )
    top_k = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.vec_id != F.col("query_id")),
        1,
        k,
    )
    return (
        query_ids.join(neighbour_lists, "digest")
        .select("query_id", F.posexplode(top_k))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
    )


def search_embeddings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of every row whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    neighbours = nearest_neighbours(embeddings, is_query=F.col("vec_id") % 100 == 0)
    if output_dir:
        neighbours.write.parquet(f"{output_dir}/nearest_neighbours.parquet")
    return neighbours
