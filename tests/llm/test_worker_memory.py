"""Test that idle Python workers release memory, which would otherwise add to later stages' usage. Texts are synthetic."""

import mmap
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldledger.llm.near_duplicates import jaccard_components
from fieldledger.llm.packing import default_tokenizer_file, tokenize
from fieldledger.llm.toxicity import (
    THRESHOLDS,
    CompressionDictionaries,
    ToxicityModel,
    toxicity_score,
    train_toxicity_model,
)

MODEL = ToxicityModel(
    CompressionDictionaries(b" grobnix ", b" kalo "), (0.0,) * (len(THRESHOLDS) + 2)
)
STEPS = {
    "training": lambda df: train_toxicity_model(
        df, df.select("doc_id", F.lit(0).alias("toxic"))
    ),
    "scoring": lambda df: df.select(toxicity_score(F.col("text"), MODEL)).collect(),
    "shingling": lambda df: jaccard_components(df).collect(),
    "tokenizing": lambda df: tokenize(df, default_tokenizer_file())
    .select("doc_tokens")
    .collect(),
}


def release_worker_memory_mb(spark) -> float:
    """Release unused Arrow memory on every idle worker and return the largest amount freed, in MB.

    Spark reuses its workers round-robin, so running many tasks reaches all of them.
    """

    def get_rss_mb() -> float:
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 1e6
        )

    def release_memory(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rss_before = get_rss_mb()
            pa.default_memory_pool().release_unused()
            yield pa.array([rss_before - get_rss_mb()] * len(batch))

    def release_memory_as_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"freed": freed_mb}) for freed_mb in release_memory(batches)
        )

    tasks_df = spark.range(48, numPartitions=48)
    probe_dfs = [
        tasks_df.select(F.arrow_udf(release_memory, "double")("id")),
        tasks_df.mapInArrow(release_memory_as_batches, "freed double"),
    ]
    return max(row[0] for probe_df in probe_dfs for row in probe_df.collect())


@pytest.mark.parametrize("step", STEPS)
def test_step_releases_worker_memory(spark, documents, prose, step):
    docs_df = documents([prose(300_000), prose(300_000)], partitions=1)
    release_worker_memory_mb(spark)
    STEPS[step](docs_df)
    assert release_worker_memory_mb(spark) < 15
