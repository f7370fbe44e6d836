"""Test that Python worker memory does not grow with the number of strings in a batch. All data is synthetic."""

import pytest

import fieldledger
from fieldledger.functions import json_text
from fieldledger.functions.per_text import apply_text_udf
from tests.building import board, collect_sorted_rows


@pytest.fixture
def little_memory(monkeypatch):
    """Fail any task that holds parsed nodes for more than a megabyte of JSON in memory at once."""
    original_flatten = json_text._flatten

    class TrackedNodes(list):
        held = 0

        def __del__(self) -> None:
            type(self).held -= self.size

    def flatten_with_memory_limit(text: str) -> list:
        nodes = TrackedNodes(original_flatten(text))
        nodes.size = len(text)
        TrackedNodes.held += nodes.size
        if TrackedNodes.held > 1 << 20:
            raise MemoryError(
                f"the nodes of {TrackedNodes.held} bytes are held at once"
            )
        return nodes

    monkeypatch.setattr(json_text, "_flatten", flatten_with_memory_limit)


def test_text_udf_keeps_results_aligned_with_inputs_of_any_size(spark):
    texts = [
        None,
        "",
        "é" * 200_000,
        "a",
        None,
        "b" * 1_000_000,
        *("c" * size for size in range(1500)),
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(texts)), "place int, text string"
    ).coalesce(1)
    result_df = df.select(
        "place", apply_text_udf(lambda text: text, "text", "string").alias("copy")
    )
    assert collect_sorted_rows(result_df, "place", "copy") == list(enumerate(texts))
