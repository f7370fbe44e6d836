"""Arrow UDF wrapper that applies a Python function to a string column with bounded memory usage."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldledger.functions.values import Value

# Results are many times larger than their input, so yield them after this many input bytes rather than once per batch.
MAX_SLICE_BYTES = 256 << 10


def _slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, ending each once it reaches `MAX_SLICE_BYTES`. Strings are never split."""
    start, slice_bytes = 0, 0
    for end, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
        slice_bytes += length or 0
        if slice_bytes >= MAX_SLICE_BYTES or end == len(texts):
            yield texts[start:end]
            start, slice_bytes = end, 0


def apply_text_udf(
    func: Callable[[str | None], Any], text: Value, schema: str
) -> Column:
    """Apply `func` to each value of `text`, returning a column with the DDL type `schema`."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slice_by_bytes(batch):
                yield pa.array(
                    [func(text) for text in batch_slice.to_pylist()], arrow_type
                )

    # Mark the UDF nondeterministic so the optimizer never duplicates the call in a pushed-down filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)
