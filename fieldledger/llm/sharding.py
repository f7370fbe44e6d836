"""Partition documents into shards of equal byte size with a histogram sort, using only built-in Spark functions."""

import json
import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.operators.ordering import find_range_index
from fieldledger.operators.staging import stage

# Number of candidate boundaries evaluated per round. This limits how much data each round collects to the driver.
PROBES_PER_ROUND = 4096
# Target size of the partitions a shard is sorted in. Partitions grow once the total count reaches `MAX_PARTITIONS`.
BYTES_PER_PART = 512 << 20
MAX_PARTITIONS = 1 << 17
# Number of low bits in the sort key used to distinguish documents with duplicate text.
_COPY_BITS = 22


class _HistogramBin(NamedTuple):
    """Key range, byte size and row count of the rows between two adjacent probes."""

    lowest: int
    highest: int
    size: int
    rows: int


def _find_splitters(
    keys_df: DataFrame,
    root_bin: _HistogramBin,
    targets: list[float],
    max_errors: list[float],
) -> list[tuple[int, int]]:
    """Return a splitter key near each target cumulative byte count, along with the number of rows below that key.

    Each round counts the exact bytes between probes, then subdivides the bins that contain a target but have no
    boundary within its maximum error. A bin with a single key cannot be split and is final.
    """
    bins = [root_bin]
    while True:
        cumulative_bytes = list(
            accumulate((hist_bin.size for hist_bin in bins), initial=0)
        )
        cumulative_rows = list(
            accumulate((hist_bin.rows for hist_bin in bins), initial=0)
        )
        edges = [hist_bin.lowest for hist_bin in bins] + [root_bin.highest + 1]

        splitters, target_bin_indices, bins_to_split = [], set(), set()
        for target, max_error in zip(targets, max_errors, strict=True):
            index = bisect_right(cumulative_bytes, target) - 1
            nearest = index + (
                cumulative_bytes[index + 1] - target < target - cumulative_bytes[index]
            )
            splitters.append((edges[nearest], cumulative_rows[nearest]))
            target_bin_indices.add(index)
            if (
                abs(cumulative_bytes[nearest] - target) > max_error
                and bins[index].lowest < bins[index].highest
            ):
                bins_to_split.add(bins[index])
        if not bins_to_split:
            return splitters

        probes = {
            edges[index + side] for index in target_bin_indices for side in (0, 1)
        }
        probes_per_bin = max(4, PROBES_PER_ROUND // len(bins_to_split))
        for hist_bin in bins_to_split:
            probes.update(
                hist_bin.lowest
                + (hist_bin.highest + 1 - hist_bin.lowest) * i // probes_per_bin
                for i in range(probes_per_bin)
            )
        histogram = keys_df.groupBy(
            find_range_index(F.col("key"), sorted(probes)).alias("bin")
        ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
        bins = sorted(_HistogramBin(*row[1:]) for row in histogram.collect())


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.005
) -> DataFrame:
    """Range-partition documents by a hash of their text into shards of approximately equal byte size.

    Each boundary is within `tolerance` (a fraction of the shard size) of its ideal position, or else at the nearest gap
    between two documents. Boundaries are computed from keys and sizes only; the full rows are then shuffled once.
    Duplicate texts are adjacent and are split across shards only where the tolerance requires it, so one large group of
    duplicates cannot skew the shards.

    Returns every input row with `size` (UTF-8 bytes of the text plus one), `shard` and `slot` (the 0-based position
    within the shard). These overwrite input columns of the same names.

    Null text is treated as empty. Duplicate rows get adjacent slots, and null IDs sort first among ties. With too few
    documents, or one larger than a shard, some shards stay empty. Empty input gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    text_hash_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text), _COPY_BITS + 2), _COPY_BITS
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        (text_hash_bits + F.pmod(F.xxhash64("doc_id"), F.lit(1 << _COPY_BITS))).alias(
            "key"
        ),
        (F.octet_length(text).cast("long") + 1).alias("size"),
    )
    staged_keys = stage(
        keyed_docs.select("key", "size"),
        {"lowest": F.min("key"), "highest": F.max("key"), "size": F.sum("size")},
    )

    # Split each shard into partitions so that no single task has to sort a whole shard.
    min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = max(
        min_partitions, (staged_keys.figures["size"] or 0) / BYTES_PER_PART
    )
    partitions_per_shard = math.ceil(min(target_partitions, MAX_PARTITIONS) / shards)
    splitters = []
    if staged_keys.count:
        root_bin = _HistogramBin(**staged_keys.figures, rows=staged_keys.count)
        partition_size = root_bin.size / (shards * partitions_per_shard)
        split_indices = range(1, shards * partitions_per_shard)
        max_errors = [
            partition_size
            * (1 / 4 if i % partitions_per_shard else tolerance * partitions_per_shard)
            for i in split_indices
        ]
        splitters = _find_splitters(
            staged_keys.rows,
            root_bin,
            [i * partition_size for i in split_indices],
            max_errors,
        )
    row_offsets = [0] + [offset for _, offset in splitters]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    slot_offset = F.get(
        F.from_json(F.lit(json.dumps(slot_offsets)), "array<bigint>"), "part"
    )

    partition_window = Window.partitionBy("part").orderBy("key", "row.doc_id", "size")
    partitioned_docs = keyed_docs.withColumn(
        "part", find_range_index(F.col("key"), [key for key, _ in splitters])
    )
    sharded_docs = partitioned_docs.repartitionById(
        len(row_offsets), "part"
    ).withColumns(
        {
            "shard": F.floor(F.col("part") / partitions_per_shard).cast("int"),
            "slot": slot_offset + F.row_number().over(partition_window) - 1,
        }
    )
    added_columns = ["size", "shard", "slot"]
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in added_columns
    ]
    return sharded_docs.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def shard_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all documents into 16 shards of approximately equal byte size and return the shard manifest.

    If `output_dir` is set, the documents are written there partitioned by shard, along with the manifest.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    sharded_docs = assign_shards(
        docs.withColumn(
            "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
        )
    )
    if output_dir:
        sharded_docs.write.partitionBy("shard").parquet(f"{output_dir}/shards")
        sharded_docs = spark.read.schema(sharded_docs.schema).parquet(
            f"{output_dir}/shards"
        )

    # `grown_shard` is null: shards are balanced by bytes, so a document has no fixed destination when a shard is added.
    manifest = sharded_docs.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
    if output_dir:
        manifest.write.parquet(f"{output_dir}/shard_manifest.parquet")
    return manifest
