"""Exactly-once processing of micro-batches from a source table into the output directory."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from fieldledger import files
from fieldledger.operators.staging import WriteResult, read_folders, stage
from fieldledger.session import disposable_scratch
from fieldledger.sinks.run import Run, Step
from fieldledger.sources.schemas import SOURCE_SCHEMAS, to_ddl
from fieldledger.sources.tables import create_literal_df, table_path
from fieldledger.streaming.progress import observe_row_count, track_progress, query_name

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# RocksDB keeps state on executor disk instead of in memory, and changelog checkpointing saves only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. Without `every_seconds`, the stream processes all available input and stops."""

    files_per_batch: int = 10_000
    every_seconds: int | None = None
    log_progress: bool = False


def take(
    step: Step, batch: DataFrame, metrics: dict[str, Column] | None = None
) -> WriteResult:
    """Stage a micro-batch. Evaluating it updates the stream's state, so it must be evaluated exactly once."""
    staged = stage(batch, metrics)
    # Read back through the run's session, since adaptive query execution is disabled in the stream's session.
    return replace(
        staged, read=partial(read_folders, step.run.spark, [staged.path], batch.schema)
    )


def read_table_or_empty(
    run: Run, table_name: str, fields: dict[str, str], predicate: Column | None = None
) -> DataFrame:
    """Read the given fields of a table, or return an empty DataFrame with that schema if it has not been written yet."""
    stored_df = run.store.read_if_written(table_name, predicate)
    return (
        create_literal_df(run.spark, fields, [])
        if stored_df is None
        else stored_df.select(*fields)
    )


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store config. A query retains the session config it was started with."""
    with _query_start_lock:
        original_config = {
            key: spark.conf.get(key, None) for key in _STATE_STORE_CONFIG
        }
        for key, value in _STATE_STORE_CONFIG.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_config.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def consume_stream(
    run: Run,
    stream_name: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[Step, DataFrame], None],
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Stream a table's new files and call `process_batch` on each micro-batch in a separate step.

    `transform` is applied to the stream, and only the columns it uses are read. Spark's checkpoint tracks
    the files in each batch, and the step commits the batch ID together with its writes. A batch that
    Spark replays after a restart is therefore detected and only updates the state.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= (run.store.progress(stream_name) or {}).get("batch_id", -1):
            batch.write.format("noop").mode("append").save()
            return
        with disposable_scratch(run.spark), run.next().sync_step(stream_name) as step:
            step.report(batch_id=batch_id)
            process_batch(step, batch)

    source_path = table_path(run.input_dir, table_name)
    if not files.is_directory(run.spark, source_path):
        # The file stream source only accepts a single file when the path is a glob pattern.
        source_path = table_path(run.input_dir, "{" + table_name + "}")
    options = UNLIMITED_FILE_AGE_OPTIONS | {"maxFilesPerTrigger": pace.files_per_batch}
    source_df = (
        run.spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[table_name]))
        .options(**options)
        .parquet(source_path)
    )
    transformed_df = transform(
        observe_row_count(source_df) if pace.log_progress else source_df
    )

    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    writer = (
        transformed_df.writeStream.queryName(query_name(run, stream_name))
        .outputMode(output_mode)
        .foreachBatch(process_batch_once)
    )
    with (
        track_progress(run, stream_name, table_name)
        if pace.log_progress
        else nullcontext()
    ):
        with _use_state_store_config(run.spark):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{run.store.root}/checkpoints/{stream_name}"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
