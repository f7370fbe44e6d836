import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from fieldledger.llm import sharding
from fieldledger.llm.sharding import assign_shards, shard_documents
from tests.building import collect_sorted_rows


def check_and_get_shard_sizes(rows: list) -> Counter:
    """Check that each shard's slots are consecutive from 0, and return each shard's size in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("probes", [16, 4096])
def test_shards_are_balanced_when_half_the_rows_are_duplicates(
    documents, prose, monkeypatch, probes
):
    monkeypatch.setattr(sharding, "PROBES_PER_ROUND", probes)
    texts = ["the same again"] * 3000 + [prose(1 + i % 4) for i in range(3000)]
    actual = assign_shards(documents(texts), shards=3, tolerance=0.002).collect()
    sizes = check_and_get_shard_sizes(actual)
    assert sorted(row.doc_id for row in actual) == list(range(6000)) and sorted(
        sizes
    ) == [0, 1, 2]
    assert all(
        size == pytest.approx(sizes.total() / 3, rel=0.004) for size in sizes.values()
    )


def test_small_duplicate_groups_are_colocated_and_assignment_is_independent_of_partitioning(
    documents,
):
    texts = [f"text {i % 1500}" for i in range(3000)]
    result_df = assign_shards(documents(texts, 2), shards=4)
    assert result_df.select("text", "shard").distinct().count() == 1500
    repartitioned_df = assign_shards(documents(texts, 9), shards=4)
    assert collect_sorted_rows(
        result_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(repartitioned_df, "doc_id", "shard", "slot")


def test_handles_edge_case_rows_and_column_name_collisions(documents):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x"), (4, "long " * 200_000)]
    extra_values = ["a", "b", "c", "c", None, "d"]
    result_df = assign_shards(
        documents(
            rows,
            key=extra_values,
            part=extra_values,
            row=extra_values,
            size=extra_values,
        )
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "key",
        "part",
        "row",
        "size",
        "shard",
        "slot",
    ]
    assert collect_sorted_rows(result_df, "doc_id", "key", "size") == [
        (1, "a", 1),
        (2, "b", 1),
        (3, "c", 3),
        (3, "c", 3),
        (4, "d", 1_000_001),
        (None, None, 2),
    ]
    assert set(check_and_get_shard_sizes(result_df.collect())) <= set(range(16))


def test_handles_single_row_and_empty_input(documents):
    assert collect_sorted_rows(assign_shards(documents(["alone"])), "slot") == [0]
    assert assign_shards(documents([])).collect() == []


def test_job_on_sample_data(spark, sample_data, output):
    data_dir = str(sample_data / "sf0.1")
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    manifest = shard_documents(spark, data_dir, output).collect()
    assert sorted(
        (row.doc_id, row["size"], row.text_crc32, row.law, row.grown_shard)
        for row in manifest
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    sizes = check_and_get_shard_sizes(manifest)
    tolerance_bytes = 0.01 * sizes.total() / 16 + max(map(len, texts.values()))
    assert len(sizes) == 16 and all(
        abs(size - sizes.total() / 16) <= tolerance_bytes for size in sizes.values()
    )
    assert spark.read.parquet(f"{output}/shards/shard=3").count() == sum(
        row.shard == 3 for row in manifest
    )


def test_shards_split_hash_order_by_cumulative_size_with_one_part_per_task(
    documents, prose, monkeypatch
):
    monkeypatch.setattr(sharding, "BYTES_PER_PART", 2000)
    texts = [f"{i} {prose(i % 9)}" for i in range(2000)]
    sharded_df = assign_shards(documents(texts, Size=texts), shards=4, tolerance=0)
    actual = sorted(
        sharded_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.text for row in actual] == sorted(
        texts, key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42)
    )

    cumulative_bytes = [0, *accumulate(len(row.text.encode()) + 1 for row in actual)]
    boundaries = [sum(row.shard < shard for row in actual) for shard in (1, 2, 3)]
    targets = [cumulative_bytes[-1] * shard / 4 for shard in (1, 2, 3)]
    assert boundaries == [
        min(
            range(len(cumulative_bytes)),
            key=lambda i: abs(cumulative_bytes[i] - target),
        )
        for target in targets
    ]
    partition_ids = [row.task for row in actual]
    assert (
        partition_ids == sorted(partition_ids)
        and len(set(partition_ids))
        == partition_ids[-1] + 1
        >= cumulative_bytes[-1] / 2000
    )
