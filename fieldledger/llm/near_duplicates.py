"""Near-duplicate detection using an exact Jaccard self-join of word shingle sets, implemented as a metric-space join.

Jaccard distance is a metric, so documents can be partitioned into regions by nearest pivot. The triangle inequality
determines which other documents must be replicated to a region as candidates to find every match for its residents
(the documents assigned to it). Regions are split recursively until they are small enough for pairwise comparison.

Random pivots do not work for text: unrelated documents are at distance 1 from every pivot, so each would be
replicated to every region. The initial pivots are therefore found by prefix filtering on shared rare shingles, which
loses no matches. Documents that provably have no match are not assigned to any region.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.texts import with_memory_release, row_ranges
from fieldledger.operators.components import connected_components
from fieldledger.operators.lookup import join_lookup, stage_and_check_broadcast
from fieldledger.operators.staging import stage, write_folder
from fieldledger.session import disposable_scratch, new_scratch_path

PIVOTS_PER_REGION = 4
# Regions with at most this many pairs are compared directly instead of being split further.
LEAF_PAIRS = 4096
# Approximate number of documents per task when computing distances to a region's pivots.
DOCS_PER_SLICE = 64
# Approximate number of shingles on each side of a comparison tile. Each document adds a fixed overhead of 256.
TILE_WEIGHT = 200_000
_BATCH_BYTES = 1 << 20
# Widens distance windows so that floating-point rounding cannot drop a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each text as sorted 64-bit hashes."""
    for row_range in row_ranges(texts, _BATCH_BYTES):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts[row_range].fill_null(""))
        )
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        hashes = vocab_hashes[encoded.indices.to_numpy()]
        bounds = np.searchsorted(
            np.flatnonzero(is_word.to_numpy(zero_copy_only=False)),
            tokens.offsets.to_numpy(),
        )
        for start, end in pairwise(bounds.tolist()):
            width = min(words, end - start)
            shingles = hashes[start : min(end, end - width + 1)]
            for offset in range(1, width):
                mixed = (shingles ^ (shingles >> 29)) * np.uint64(0x9E3779B97F4A7C15)
                shingles = (
                    mixed + hashes[start + offset : start + offset + len(shingles)]
                )
            sorted_hashes = np.sort(shingles.view(np.int64))
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def _shingle_documents(docs: DataFrame, words: int, share: float = 1.0) -> DataFrame:
    """Return `doc_id`, the `size` and `digest` of its full shingle set, and `shingles` sampled by hash.

    `share` is the fraction of the hash space to keep.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_range in row_ranges(batch["text"], _BATCH_BYTES):
                sets = list(_shingle_sets(batch["text"][row_range], words))
                columns = {
                    "doc_id": batch["doc_id"][row_range],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(
                        [hashlib.sha256(shingles).digest() for shingles in sets]
                    ),
                    "shingles": pa.array(
                        [s[(s & 0xFFFF) < share * 0x10000] for s in sets],
                        pa.list_(pa.int64()),
                    ),
                }
                yield pa.record_batch(columns)

    return docs.mapInArrow(
        with_memory_release(shingle_batches),
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def _join_payload(rows: DataFrame, payload_df: DataFrame, key: str) -> DataFrame:
    """Join narrow rows to their texts or sets, broadcasting `rows` when small enough to avoid shuffling the payload."""
    rows, can_broadcast = stage_and_check_broadcast(rows)
    return payload_df.join(F.broadcast(rows) if can_broadcast else rows, key)


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share with any match."""
    return F.ceil(size * threshold.numerator / threshold.denominator)


def _find_unmatchable_docs(
    docs: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return `doc_id` and `size` for documents with too many unique shingles to match any other document.

    A sample of the shingle hashes is enough to prove this. Documents it cannot rule out go through the full join.
    """
    sampled_df = _shingle_documents(docs, words, share=float(2 * (1 - threshold)))
    return (
        sampled_df.select("doc_id", "size", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("private"))
        .filter(
            F.col("size") - F.col("private") < _min_overlap(F.col("size"), threshold)
        )
        .select("doc_id", "size")
    )


def _assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each matchable set to one home region and replicate its potential matches there as candidates.

    Uses prefix filtering: with shingles ordered from rarest to most common, two matching sets must share a shingle in
    their prefixes. A prefix ends where too few shingles remain to reach the threshold. A set's home region is the
    smallest id of any document containing one of its prefix shingles.
    """
    postings_df = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles_df = stage(
        postings_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("id").alias("first_holder"))
        .filter(F.col("holders") > 1)
    ).rows

    # Both sides of each join on `shingle` are plain scans, so Spark can split partitions skewed by common shingles.
    set_window = Window.partitionBy("id")
    frequency_window = set_window.orderBy(F.desc("holders"), "shingle")
    prefixes_df = stage(
        postings_df.join(shared_shingles_df, "shingle")
        .withColumn("rank", F.row_number().over(frequency_window))
        .withColumn("centrality", F.sum("holders").over(set_window) / F.col("size"))
        .filter(F.col("rank") >= _min_overlap(F.col("size"), threshold))
        .select(
            "id",
            "size",
            "shingle",
            "centrality",
            F.min("first_holder").over(set_window).alias("home"),
        )
    ).rows
    shingle_regions_df = stage(
        prefixes_df.groupBy("shingle", F.col("home").alias("region")).agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
    ).rows
    return (
        prefixes_df.join(shingle_regions_df, "shingle")
        .filter(F.col("size") >= _min_overlap(F.col("smallest"), threshold))
        .filter(F.col("largest") >= _min_overlap(F.col("size"), threshold))
        .select(
            F.col("region").cast("string"),
            "id",
            "size",
            "centrality",
            (F.col("region") == F.col("home")).alias("resident"),
            F.lit(True).alias("candidate"),
        )
        .distinct()
    )


def _region_sizes(members: DataFrame) -> DataFrame:
    """Compute per-region row and tile counts for residents (the query side) and the candidates compared with them."""
    weight = F.col("size") + 256
    return (
        members.groupBy("region")
        .agg(
            F.count("*").alias("members"),
            F.count_if("resident").alias("residents"),
            F.count_if("candidate").alias("candidates"),
            F.ceil(F.sum(F.when(F.col("resident"), weight)) / TILE_WEIGHT).alias(
                "tile_rows"
            ),
            F.ceil(F.sum(F.when(F.col("candidate"), weight)) / TILE_WEIGHT).alias(
                "tile_columns"
            ),
            F.max("parent_candidates").alias("parent_candidates"),
        )
        .filter(
            (F.col("members") > 1)
            & (F.col("residents") > 0)
            & (F.col("candidates") > 0)
        )
    )


def _measure(
    members: DataFrame, sets: DataFrame, threshold: Fraction, level: int
) -> DataFrame:
    """Select pivots from each region's residents and return one row per member and pivot with their `distance`.

    Level 0 uses the most central residents, which match most documents in a near-duplicate cluster. Later levels
    select pivots at random.
    """
    shingles_df = sets.select("id", "shingles")
    pivot_order = F.desc("centrality") if level == 0 else F.xxhash64(F.lit(level), "id")
    num_slices = F.ceil(F.col("members") / DOCS_PER_SLICE)
    pivot_ids_df = (
        members.filter(F.col("resident"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("region").orderBy(pivot_order, "id")
            ),
        )
        .filter(F.col("rank") <= PIVOTS_PER_REGION)
        .filter(F.col("rank") <= F.sqrt("residents"))
        .select("region", "id", num_slices.alias("slices"))
    )
    pivots_df = (
        _join_payload(pivot_ids_df, shingles_df, "id")
        .groupBy("region", "slices")
        .agg(F.collect_list(F.struct("id", "shingles")).alias("pivots"))
        .select(
            "region",
            "pivots",
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        )
    )

    def compute_overlap(pivot: Column) -> Column:
        overlap = F.size(F.array_intersect("shingles", pivot.shingles))
        return F.struct(
            pivot.id.alias("pivot"),
            F.size(pivot.shingles).alias("size"),
            overlap.alias("overlap"),
        )

    def compute_distance(pair: Column) -> Column:
        union_size = F.col("size") + pair.size - pair.overlap
        return F.struct(
            (1 - pair.overlap / union_size).alias("distance"),
            F.xxhash64("id", pair.pivot).alias("tie"),
            pair.pivot.alias("pivot"),
            (pair.overlap >= _min_overlap(union_size, threshold)).alias("linked"),
        )

    member_cols = [
        "region",
        "id",
        "size",
        "centrality",
        "resident",
        "candidate",
        "candidates",
    ]
    return (
        _join_payload(
            members.select(
                *member_cols, F.pmod(F.xxhash64("id"), num_slices).alias("slice")
            ),
            shingles_df,
            "id",
        )
        .join(pivots_df, ["region", "slice"])
        .select(
            *member_cols,
            F.sort_array(
                F.transform(F.transform("pivots", compute_overlap), compute_distance)
            ).alias("measured"),
        )
        .select(
            *member_cols,
            F.get("measured", 0).distance.alias("nearest"),
            F.posexplode("measured"),
        )
        .select(
            *member_cols, "nearest", (F.col("pos") == 0).alias("is_nearest"), "col.*"
        )
    )


def _split_regions(
    measured: DataFrame, threshold: Fraction, count_links: bool, level: int
) -> DataFrame:
    """Partition residents into Voronoi regions by nearest pivot and add the candidates in each distance window.

    Each pivot gets two regions: a core for residents that match it, and an outer region for the rest. A candidate can
    be within `radius` of a resident only if their distances to the pivot differ by at most `radius`, and the candidate
    is at most `2 * radius` farther from this pivot than from its nearest one. Unless `count_links` is set, documents
    that match the pivot are not compared in its core because they are already connected. This keeps the cost linear
    for very large near-duplicate clusters.
    """
    radius = float(1 - threshold) + _ROUNDING_TOLERANCE
    distance = F.col("distance")
    is_assigned = F.col("resident") & F.col("is_nearest")
    distance_bounds_df = stage(
        measured.filter(is_assigned)
        .groupBy("region", "pivot", F.col("linked").alias("core"))
        .agg(F.min(distance).alias("inner"), F.max(distance).alias("outer"))
    ).rows
    in_window = distance.between(F.col("inner") - radius, F.col("outer") + radius) & (
        distance - F.col("nearest") <= 2 * radius
    )
    already_connected = F.col("core") & F.col("linked") & F.lit(not count_links)
    return (
        measured.join(distance_bounds_df, ["region", "pivot"])
        .select(
            F.concat_ws("/", "region", "pivot", "core").alias("region"),
            "id",
            "size",
            "centrality",
            (is_assigned & (F.col("linked") == F.col("core"))).alias("resident"),
            (F.col("candidate") & in_window & ~already_connected).alias("candidate"),
            F.when(F.lit(level > 0), F.col("candidates")).alias("parent_candidates"),
        )
        .filter(F.col("resident") | F.col("candidate"))
    )


def _compare_candidates(
    leaves: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare residents with candidates in each tile.

    Returns one row per matched resident and tile. `links` is the number of matching documents, and `linked` holds
    just enough of their ids to preserve the connected components.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("id", "size", "copies")
        )
        is_resident = tile["as_resident"].to_numpy()
        encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        ends = np.cumsum(sizes)
        candidates = np.flatnonzero(~is_resident)
        candidate_codes = codes[np.repeat(~is_resident, sizes)].astype(np.intp)
        candidate_starts = np.cumsum(sizes[candidates]) - sizes[candidates]

        results, component_ids = [], ids[candidates]
        for row in np.flatnonzero(is_resident) if len(candidates) else []:
            has_shingle = np.zeros(len(encoded.dictionary), bool)
            has_shingle[codes[ends[row] - sizes[row] : ends[row]]] = True
            overlap = np.add.reduceat(
                has_shingle[candidate_codes], candidate_starts, dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - overlap
            is_match = (
                overlap * threshold.denominator >= union * threshold.numerator
            ) & (ids[candidates] != ids[row])
            if is_match.any():
                merged_ids = np.unique(component_ids[is_match])
                component_ids[np.isin(component_ids, merged_ids)] = merged_ids[0]
                results.append(
                    {
                        "id": ids[row],
                        "links": copies[candidates][is_match].sum(),
                        "linked": merged_ids,
                    }
                )
        schema = pa.schema(
            {"id": pa.int64(), "links": pa.int64(), "linked": pa.list_(pa.int64())}
        )
        return pa.Table.from_pylist(results, schema)

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    residents_df = leaves.filter(F.col("resident")).select(
        "region",
        "id",
        hash_bucket("tile_rows").alias("row"),
        explode_buckets("tile_columns").alias("column"),
    )
    candidates_df = leaves.filter(F.col("candidate")).select(
        "region",
        "id",
        explode_buckets("tile_rows").alias("row"),
        hash_bucket("tile_columns").alias("column"),
    )
    tiles_df = residents_df.withColumn("as_resident", F.lit(True)).union(
        candidates_df.withColumn("as_resident", F.lit(False))
    )
    return (
        _join_payload(tiles_df, sets.select("id", "size", "copies", "shingles"), "id")
        .groupBy("region", "row", "column")
        .applyInArrow(compare_tile, "id long, links long, linked array<long>")
    )


def _similarity_join(
    sets: DataFrame, threshold: Fraction, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting matching sets, and each set's count of `links` to documents with a different set."""
    members = _assign_initial_regions(sets, threshold).withColumn(
        "parent_candidates", F.lit(None).cast("long")
    )
    edge_dfs, leaf_dfs = [], []
    for level in count():
        members = stage(members).rows
        # Stop splitting once pivots prune too few candidates. This guarantees that the recursion terminates.
        has_shrunk = F.coalesce(
            F.col("candidates") < 0.75 * F.col("parent_candidates"), F.lit(True)
        )
        should_split = F.lit(level == 0) | (
            has_shrunk & (F.col("residents") * F.col("candidates") > LEAF_PAIRS)
        )
        region_sizes = stage(
            _region_sizes(members).withColumn("open", should_split),
            {"open": F.count_if("open")},
        )
        members = members.drop("parent_candidates").join(region_sizes.rows, "region")
        leaf_dfs.append(members.filter(~F.col("open")))
        if not region_sizes.figures["open"]:
            break
        distances_df = stage(
            _measure(members.filter(F.col("open")), sets, threshold, level)
        ).rows
        edge_dfs.append(
            distances_df.filter(F.col("linked")).select(
                "id", F.col("pivot").alias("other")
            )
        )
        members = _split_regions(distances_df, threshold, count_links, level)

    matches_df = stage(
        _compare_candidates(reduce(DataFrame.unionByName, leaf_dfs), sets, threshold)
    ).rows
    edge_dfs.append(matches_df.select("id", F.explode("linked").alias("other")))
    return reduce(DataFrame.unionByName, edge_dfs), matches_df.groupBy("id").agg(
        F.sum("links").alias("links")
    )


def jaccard_components(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Cluster documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per id with `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.
    Setting `count_links` adds `n_links`, the exact number of similar documents. This requires comparing every pair in
    a near-duplicate cluster, which computing the components alone does not.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by 64-bit hash. Texts
    are never truncated. A text shorter than `words` words is a single shingle; a null or blank text has no shingles
    and no matches. The threshold is inclusive. Rows are deduplicated by id, keeping the largest shingle set, and rows
    with a null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    exact_threshold = Fraction(str(threshold))
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )

    result_path = new_scratch_path(spark)
    with disposable_scratch(spark):
        unmatchable_df = (
            _find_unmatchable_docs(docs, words, exact_threshold)
            .groupBy("doc_id")
            .agg(F.max("size").alias("size"))
        )
        id_counts_df = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
        is_singleton = F.isnotnull("size") & (F.col("rows") == 1)
        flagged_df = stage(
            id_counts_df.join(unmatchable_df, "doc_id", "left").select(
                "doc_id", "size", is_singleton.alias("alone")
            )
        ).rows
        candidates_df = _join_payload(
            flagged_df.filter(~F.col("alone")).select("doc_id"), docs, "doc_id"
        )
        shingled_df = stage(_shingle_documents(candidates_df, words)).rows
        largest_set_df = shingled_df.groupBy("doc_id").agg(
            F.max(F.struct("size", "digest")).alias("set")
        )
        doc_digests_df = stage(
            largest_set_df.select("doc_id", "set.size", "set.digest")
        ).rows

        # Deduplicate identical shingle sets before the join, using the smallest document id as the representative.
        by_digest = doc_digests_df.filter(F.col("size") > 0).groupBy("digest", "size")
        sets = stage(
            shingled_df.groupBy("digest")
            .agg(F.first("shingles").alias("shingles"))
            .join(
                by_digest.agg(
                    F.min("doc_id").alias("id"), F.count("*").alias("copies")
                ),
                "digest",
            )
        ).rows
        edges_df, link_counts_df = _similarity_join(sets, exact_threshold, count_links)
        set_components_df = (
            sets.select("digest", "id", "copies")
            .join(
                connected_components(edges_df).withColumnRenamed("node", "id"),
                "id",
                "left",
            )
            .join(link_counts_df, "id", "left")
        )
        doc_components_df = join_lookup(
            doc_digests_df, set_components_df, "digest", spread_by="doc_id"
        )

        all_docs_df = doc_components_df.unionByName(
            flagged_df.filter(F.col("alone")), allowMissingColumns=True
        )
        n_links = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")
        result_df = all_docs_df.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "id", "doc_id").alias("component_id"),
            *([n_links.alias("n_links")] if count_links else []),
        )
        return write_folder(result_df, result_path).rows


def group_near_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    groups_df = jaccard_components(docs, words=3, threshold=0.9)
    if output_dir:
        groups_df.write.parquet(f"{output_dir}/near_duplicate_groups.parquet")
    return groups_df
