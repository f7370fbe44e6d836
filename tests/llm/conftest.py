import os
import random
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from (id, text) pairs, or from texts with IDs 0, 1, ..."""

    def build(rows: list, partitions: int = 3, **columns: list) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        table = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
        table |= {
            name: pa.array(values, pa.string()) for name, values in columns.items()
        }
        return spark.createDataFrame(pa.table(table)).repartition(partitions)

    return build


@pytest.fixture
def prose() -> Callable[[int], str]:
    """Return a function that generates synthetic text with the given number of words."""
    rng = random.Random(7)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "dar", "ib"]
    vocabulary = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(600)
    ]
    return lambda num_words: " ".join(rng.choices(vocabulary, k=num_words))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
