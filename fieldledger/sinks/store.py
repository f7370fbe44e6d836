"""Transactional table store that commits a step's tables, logs and progress atomically.

Every write goes to a new folder of plain files. A step then adds one numbered file under `commits/` that
lists the folders making up each table, and readers use the latest commit file. A failed step leaves
no visible changes, and files are never overwritten or deleted.

A table that has never been written falls back to the table of the same name in the input folder.
"""

import io
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import asdict
from functools import partial, reduce
from typing import Any, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldledger import files
from fieldledger.operators.staging import (
    WriteResult,
    write_with_metrics,
    read_folders,
    write_folder,
)
from fieldledger.sinks.layouts import (
    WRITE_COLUMN,
    PartitionLayout,
    read_partitions,
    parse_partition_value,
)
from fieldledger.sources.tables import read_table, table_path

Metrics = dict[str, Column] | None


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit conflicts with another job's change to the same table."""


class Store:
    """A snapshot of the tables in one output folder, as of the last loaded commit."""

    # Serialize commits within a process, regardless of the file system's rename guarantees.
    _lock = threading.RLock()

    def __init__(
        self, spark: SparkSession, output_dir: str, input_dir: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, str(output_dir))
        self._input_dir = input_dir
        self._inputs: dict[str, DataFrame] = {}
        self._held_back: list[Callable[[dict], dict]] | None = None
        latest_commit = files.read_latest_json_file(
            spark, f"{self.root}/commits/*.json"
        )
        self._state = latest_commit or {"version": 0, "progress": {}, "tables": {}}

    def refresh(self) -> dict:
        """Load and return the latest commit."""
        with self._lock:
            while self._held_back is None and files.exists(
                self.spark, path := self._next_commit()
            ):
                self._state = files.read_json_file(self.spark, path)
            return self._state

    def tables(self) -> list[str]:
        """Return the names of the tables written so far."""
        return sorted(self._state["tables"])

    def progress(self, name: str | None = None) -> Any:
        """Return the progress value last saved under `name`, or all values if no name is given."""
        return self._state["progress"].get(name) if name else self._state["progress"]

    def describe(self, name: str) -> dict | None:
        """Return a table's metadata (schema and folders), falling back to the input table if there is one."""
        if metadata := self._state["tables"].get(name):
            return metadata
        if self._input_dir is None or not files.exists(
            self.spark, path := table_path(self._input_dir, name)
        ):
            return None
        return _build_table_metadata(self.read(name).schema) | {
            "folders": [files.qualify_path(self.spark, path)]
        }

    def folders(self, name: str) -> list[str]:
        return (self.describe(name) or {}).get("folders", [])

    def partitions(self, name: str, values: Collection[Any]) -> list[str]:
        """Return the folders of a partitioned table that match the given partition values."""
        partition_values = set(map(str, values))
        return [
            folder
            for folder in self.folders(name)
            if parse_partition_value(folder) in partition_values
        ]

    def layout(self, name: str) -> PartitionLayout | None:
        return _parse_layout(self._state["tables"].get(name))

    def unused_folders(self) -> list[str]:
        """Return folders left by replaced versions and failed steps. Only delete them while no job is running."""
        referenced_folders = {
            path for name in self.tables() for path in self.folders(name)
        }
        all_folders = [
            folder
            for name in self.tables()
            for path in files.glob_paths(self.spark, f"{self.root}/{name}/*")
            for folder in files.glob_paths(self.spark, f"{path}/*=*") or [path]
        ]
        return sorted(set(all_folders) - referenced_folders)

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a table. `where` may reference the partition column, even if it is hidden."""
        if name in self._state["tables"]:
            df = self.scan(name, self.folders(name))
        else:
            if name not in self._inputs:
                self._inputs[name] = read_table(self.spark, self._input_dir, name)
            df = self._inputs[name]
        df = df if where is None else df.where(where)
        layout = self.layout(name)
        return (
            df.drop(layout.column) if layout and layout.column.startswith("_") else df
        )

    def read_if_written(
        self, name: str, where: Column | None = None
    ) -> DataFrame | None:
        return self.read(name, where) if name in self._state["tables"] else None

    def scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, including the partition column."""
        metadata = self.describe(name)
        schema = StructType.fromJson(metadata["schema"])
        if metadata["layout"]:
            return read_partitions(self.spark, folders, schema)
        return read_folders(self.spark, list(folders), schema, metadata["format"])

    def publish(self, update_fn: Callable[[dict], dict]) -> None:
        """Write the next commit file. If another job writes that version first, retry on top of its commit."""
        with self._lock:
            if self._held_back is not None:
                self._state = update_fn(self._state)
                self._held_back.append(update_fn)
                return
            while True:
                latest_commit = self.refresh()
                state = update_fn(latest_commit) | {
                    "version": latest_commit["version"] + 1
                }
                with suppress(FileExistsError):
                    files.create_json_file(self.spark, self._next_commit(), state)
                    self._state = state
                    return

    @contextmanager
    def as_one_commit(self) -> Iterator[None]:
        """Run the block as one transaction: steps see earlier steps' writes, which are published only if all succeed."""
        initial_state = self.refresh()
        pending_updates = []
        self._held_back = pending_updates
        try:
            yield
        finally:
            self._state, self._held_back = initial_state, None
        self.publish(
            lambda state: reduce(
                lambda acc, update_fn: update_fn(acc), pending_updates, state
            )
        )

    def _next_commit(self) -> str:
        return f"{self.root}/commits/{self._state['version'] + 1:010d}.json"


def _build_table_metadata(
    schema: StructType,
    file_format: str = "parquet",
    layout: PartitionLayout | None = None,
) -> dict:
    return {
        "format": file_format,
        "schema": schema.jsonValue(),
        "layout": layout and asdict(layout),
        "folders": [],
    }


def _parse_layout(metadata: dict | None) -> PartitionLayout | None:
    return (
        PartitionLayout(**metadata["layout"])
        if metadata and metadata["layout"]
        else None
    )


class Commit:
    """A set of concurrent writes, published atomically when the `with` block exits without error.

    Jobs may share an output folder and append to its tables. Rewrites use optimistic concurrency control:
    the commit fails if another job has modified the table in the meantime.
    """

    def __init__(self, store: Store):
        self.store, self.id = store, uuid.uuid4().hex
        self._tables_at_start = store.refresh()["tables"]
        self._claimed: set[str] = set()
        self._threads = ThreadPoolExecutor(max_workers=8)
        self._work: list[Future] = []
        self._changes: list[tuple[str, Callable]] = []
        self._progress: dict[str, Any] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
                self.store.publish(self._changed)
        finally:
            self._threads.shutdown(cancel_futures=True)

    def _changed(self, state: dict) -> dict:
        tables = dict(state["tables"])
        if conflicts := [
            name
            for name in self._claimed
            if tables.get(name) != self._tables_at_start.get(name)
        ]:
            raise ConcurrentModificationError(", ".join(sorted(conflicts)))
        for name, update_fn in self._changes:
            metadata = update_fn(tables.get(name))
            tables[name] = metadata and metadata | {"commit": self.id}
        active_tables = {
            name: metadata for name, metadata in tables.items() if metadata
        }
        return state | {
            "tables": active_tables,
            "progress": state["progress"] | self._progress,
        }

    def wait(self) -> None:
        """Block until all submitted writes complete, and raise if one failed."""
        for future in self._work:
            future.result()

    def in_background(self, func: Callable, *args: Any) -> Future:
        """Run `func` in a background thread. The commit waits for it and fails if it raises."""
        future = self._threads.submit(
            inheritable_thread_target(self.store.spark)(func), *args
        )
        self._work.append(future)
        return future

    def remember(self, name: str, value: Any) -> None:
        """Save a small JSON-serializable progress value with this commit."""
        self._progress[name] = value

    def claim(self, name: str) -> None:
        """Make the commit fail if another job modifies this table first."""
        self._claimed.add(name)

    def point(self, name: str, metadata: dict | None) -> None:
        """Set a table's metadata, in `Store.describe` format, e.g. to restore an earlier version. None drops the table."""
        self._changes.append((name, lambda _: metadata))
        self.claim(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        metrics: Metrics = None,
        file_format: str = "parquet",
        audit: Sequence[str] = (),
        layout: PartitionLayout | None = None,
    ) -> Future[WriteResult]:
        """Overwrite the table with `df`. `audit` columns are written but excluded from the table schema."""
        df = layout.arranged(df) if layout else df
        metadata = _build_table_metadata(
            StructType([field for field in df.schema if field.name not in audit]),
            file_format,
            layout,
        )
        self.point(name, metadata)
        return self.in_background(
            self._write, name, metadata, df, metrics, metadata["folders"]
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        metrics: Metrics = None,
        layout: PartitionLayout | None = None,
        instead_of: Collection[str] = (),
    ) -> Future[WriteResult]:
        """Append rows without modifying existing files, optionally replacing the folders in `instead_of`.

        `layout` only applies to a new table. An existing table keeps its layout.
        """
        metadata = self.store.describe(name)
        layout = _parse_layout(metadata) if metadata else layout
        df = layout.arranged(df) if layout else df
        metadata = metadata or _build_table_metadata(df.schema, layout=layout)
        return self.in_background(
            self._write,
            name,
            metadata,
            df,
            metrics,
            self._extend(name, metadata, set(instead_of)),
        )

    def log_line(self, name: str, record: dict, schema: StructType) -> None:
        """Append one row without running a Spark job, so it can be written even when jobs fail."""
        buffer = io.BytesIO()
        folder = f"{self.store.root}/{name}/{uuid.uuid4().hex}"
        pq.write_table(pa.Table.from_pylist([record], to_arrow_schema(schema)), buffer)
        files.create(self.store.spark, f"{folder}/line.parquet", buffer.getvalue())
        self._extend(
            name, self.store.describe(name) or _build_table_metadata(schema), set()
        ).append(folder)

    def _extend(
        self, name: str, base_metadata: dict, replaced_folders: set[str]
    ) -> list[str]:
        """Register an append and return a list for the caller to fill with the new folders."""
        new_folders = []

        def update_folders(current_metadata: dict | None) -> dict:
            metadata = current_metadata or base_metadata
            if metadata["layout"] != base_metadata[
                "layout"
            ] or not replaced_folders <= set(metadata["folders"]):
                raise ConcurrentModificationError(name)
            return metadata | {
                "folders": [
                    folder
                    for folder in metadata["folders"]
                    if folder not in replaced_folders
                ]
                + new_folders
            }

        self._changes.append((name, update_folders))
        return new_folders

    def _write(
        self,
        name: str,
        metadata: dict,
        df: DataFrame,
        metrics: Metrics,
        folders: list[str],
    ) -> WriteResult:
        spark = self.store.spark
        layout = _parse_layout(metadata)
        path = f"{self.store.root}/{name}/{f'{WRITE_COLUMN}=' if layout else ''}{uuid.uuid4().hex}"
        if not layout:
            folders.append(path)
            return write_folder(df, path, metrics, metadata["format"])
        count, metric_values = write_with_metrics(
            df, metrics, partial(layout.write, path=path)
        )
        folders.extend(files.glob_paths(spark, f"{path}/{layout.column}=*"))
        hidden_columns = [layout.column] * layout.column.startswith("_")
        return WriteResult(
            path,
            count,
            metric_values,
            lambda: read_partitions(spark, folders, df.schema).drop(*hidden_columns),
        )
