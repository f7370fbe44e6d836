"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

For a radius r, each bit position is assigned a non-zero label vector of r + 1 bits. Each such vector v also defines a
hash table whose mask selects the positions whose label has an odd dot product with v. The labels of r differing
positions cannot span the space, so some v is orthogonal to all of them. Its mask excludes those positions, and the pair
collides in that table. Unlike bit-sampling LSH, this has no false negatives within the radius.

Oversized buckets are split recursively using the bits their mask excluded. Each level roughly halves the remaining
bits, so no bucket is oversized after a few levels, regardless of how skewed the fingerprints are.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.components import (
    connected_components,
    compute_component_roots,
)
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.staging import stage

BITS = 64
HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split further instead of being searched pairwise.
CROWDED = 2048
_SHINGLE_BATCH_SIZE = 65_536


def _fingerprint(text: bytes, words: int) -> bytes:
    # On bytes, `lower` only affects A-Z and `split` only recognises ASCII whitespace.
    tokens = text.lower().split()
    shingles = zip(
        *(islice(tokens, start, None) for start in range(min(words, len(tokens)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, words: int = 5) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer, by bitwise majority vote over its shingles' XXH64 hashes.

    A shingle is `words` consecutive words, ASCII-lowercased and joined by spaces. Repeated shingles count once per
    occurrence. A text with fewer words forms a single shingle. Null texts and texts with no words hash to 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text.as_py() or b"", words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash_udf(text)


def covering_masks(radius: int, kept: int = 0) -> list[int]:
    """Return signed masks that extend `kept`, such that any `radius` other bits are excluded by at least one mask."""
    vectors = range(1, 2 ** (radius + 1))
    # The first labels span the space. Using odd-weight labels first balances the mask sizes when few bits are free.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bits = list(
        zip(
            (1 << pos for pos in range(BITS) if not kept >> pos & 1),
            cycle(labels),
            strict=False,
        )
    )
    masks = {
        kept % 2**BITS
        | sum(bit for bit, label in free_bits if (label & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(mask - (mask >> (BITS - 1) << BITS) for mask in masks)


def _build_spanning_forest(
    masks: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Connect fingerprints within the radius in each contiguous bucket, emitting at most one edge per fingerprint."""
    bucket_keys = fingerprints & masks
    roots = np.arange(len(fingerprints))
    left = roots.copy()
    for offset in count(1):
        left = left[left + offset < len(fingerprints)]
        left = left[
            (bucket_keys[left] == bucket_keys[left + offset])
            & (masks[left] == masks[left + offset])
        ]
        if not len(left):
            break
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        to_merge = left[(distances <= radius) & (roots[left] != roots[left + offset])]
        if len(to_merge):
            roots = compute_component_roots(
                roots[to_merge], roots[to_merge + offset], len(fingerprints)
            )[roots]
    is_non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"one": fingerprints[roots][is_non_root], "other": fingerprints[is_non_root]}
    )


def _search_buckets(entries_df: DataFrame, radius: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = fingerprints = np.zeros(0, np.int64)
        for batch in batches:
            masks = np.append(masks, batch["mask"])
            fingerprints = np.append(fingerprints, batch["fingerprint"])
            # Buffer the last bucket, since it may continue in the next batch.
            last_bucket_start = np.argmax(
                (masks == masks[-1]) & ((fingerprints ^ fingerprints[-1]) & masks == 0)
            )
            yield _build_spanning_forest(
                masks[:last_bucket_start], fingerprints[:last_bucket_start], radius
            )
            masks = masks[last_bucket_start:]
            fingerprints = fingerprints[last_bucket_start:]
        yield _build_spanning_forest(masks, fingerprints, radius)

    keys = ["mask", F.col("fingerprint").bitwiseAND(F.col("mask"))]
    sorted_df = (
        entries_df.select("mask", "fingerprint")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "fingerprint")
    )
    return sorted_df.mapInArrow(search_partition, "one long, other long")


def find_hamming_edges(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct `fingerprint` values that give the same components as all pairs within `radius`."""
    # A bucket with over 2^(radius + 1) members has enough free bits for every refined mask to add at least one.
    max_bucket_size = max(CROWDED, 2 ** (radius + 1))
    pending_df, masks, edge_dfs = (
        fingerprints_df.select(F.lit(0).cast("long").alias("mask"), "fingerprint"),
        [0],
        [],
    )
    while masks:
        refinements_json = json.dumps(
            {mask: covering_masks(radius, mask) for mask in masks}
        )
        refined_masks = F.from_json(
            F.lit(refinements_json), "map<string, array<bigint>>"
        )[F.col("mask").cast("string")]
        entries_df = pending_df.select(
            F.explode(refined_masks).alias("mask"), "fingerprint"
        )
        if edge_dfs:
            entries_df = entries_df.distinct()
        entries_df = entries_df.withColumn(
            "bucket", F.struct("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )

        bucket_sizes_df = entries_df.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized = stage(
            bucket_sizes_df.filter(F.col("size") > max_bucket_size),
            {"masks": F.collect_set("bucket.mask")},
        )
        masks = oversized.figures["masks"]
        if masks:
            flagged_df = join_lookup_adaptive(
                entries_df, oversized.rows, "bucket", spread_by="fingerprint"
            )
            pending_df = stage(
                flagged_df.filter(F.isnotnull("size")).select("mask", "fingerprint")
            ).rows
            entries_df = flagged_df.filter(F.isnull("size"))
        edge_dfs.append(stage(_search_buckets(entries_df, radius).distinct()).rows)
    return reduce(DataFrame.union, edge_dfs)


def simhash_components(
    docs_df: DataFrame, words: int = 5, radius: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints with a Hamming distance of at most `radius`.

    Returns one row per input row: `doc_id`, `fingerprint` as 16 hex digits, and `component_id`, the smallest id in the
    document's component. Fingerprints are deduplicated before the search, however many documents share them.

    Texts are not truncated. Null texts and texts with no words get fingerprint 0 and are linked like any other.
    Duplicate rows get the same result, and rows that only share an id are processed independently. A null id is only
    used as `component_id` if the component has no other id. Other columns are ignored, and empty input gives an empty
    result.
    """
    if words < 1 or not 0 <= radius <= 8:
        raise ValueError(
            "A shingle needs a word, and the radius, which doubles the tables with each bit, is 0 to 8"
        )
    hashed_df = stage(
        docs_df.select("doc_id", simhash(F.col("text"), words).alias("fingerprint"))
    ).rows
    stats_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = stage(stats_df).rows

    components_df = connected_components(find_hamming_edges(distinct_df, radius)).toDF(
        "fingerprint", "group"
    )
    dupes_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        F.isnotnull("group") | (F.col("copies") > 1)
    )
    groups_df = stage(
        dupes_df.select(
            "fingerprint", F.ifnull("group", "fingerprint").alias("group"), "first_id"
        )
    ).rows
    min_ids_df = groups_df.groupBy("group").agg(F.min("first_id").alias("smallest"))
    lookup_df = join_lookup_adaptive(
        groups_df, min_ids_df, "group", spread_by="fingerprint"
    ).select("fingerprint", "smallest")
    return join_lookup_adaptive(
        hashed_df, lookup_df, "fingerprint", spread_by="doc_id"
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        F.ifnull("smallest", "doc_id").alias("component_id"),
    )


def group_by_simhash(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a maximum Hamming distance of four."""
    groups_df = simhash_components(
        spark.read.parquet(f"{input_dir}/documents.parquet"), words=4, radius=4
    )
    if output_dir:
        groups_df.write.parquet(f"{output_dir}/simhash_groups.parquet")
    return groups_df
