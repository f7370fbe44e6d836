"""Progress reporting for streaming queries: throughput and estimated time remaining."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from fieldledger import files
from fieldledger.sinks.run import Run, log
from fieldledger.sources.schemas import to_ddl

PROGRESS_FIELDS = {
    **dict.fromkeys(
        ("batch_id", "input_rows", "rows_done", "rows_left", "state_rows"), "bigint"
    ),
    **dict.fromkeys(
        ("seconds", "seconds_so_far", "rows_per_second", "seconds_left"), "double"
    ),
}
_INPUT_OBSERVATION = "arrived"
_LAST_EVENT_TIMEOUT_SECONDS = 60


def query_name(run: Run, name: str) -> str:
    return f"{name} to {run.store.root}"


def observe_row_count(df: DataFrame) -> DataFrame:
    """Count each batch's input rows. Spark's built-in metric counts a row once per plan branch that reads it."""
    return df.observe(_INPUT_OBSERVATION, F.count("*").alias("rows"))


class ProgressListener(StreamingQueryListener):
    """Logs progress for each batch of one stream and saves it to `progress/<stream>/<batch>.json`.

    Spark only reports a batch after it is committed. Totals resume from the last saved entry, so each batch is counted
    once across restarts. Time remaining is estimated from the average throughput and the source row count at startup.
    """

    def __init__(self, run: Run, name: str, total_rows: int):
        self.run = run
        self.name = name
        self.landed_rows = total_rows
        self.folder = f"{run.store.root}/progress/{name}"
        initial_progress = {"batch_id": -1, "rows_done": 0, "seconds_so_far": 0.0}
        self.last = (
            files.read_latest_json_file(run.spark, f"{self.folder}/*.json")
            or initial_progress
        )
        self.query_run = None
        self.has_ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == query_name(self.run, self.name):
            self.query_run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_executed = (
            progress.runId == self.query_run and "addBatch" in progress.durationMs
        )
        if not batch_executed or progress.batchId <= self.last["batch_id"]:
            return
        input_rows = (
            progress.observedMetrics[_INPUT_OBSERVATION]["rows"]
            if _INPUT_OBSERVATION in progress.observedMetrics
            else 0
        )
        batch_seconds = progress.batchDuration / 1000
        processed_rows = self.last["rows_done"] + input_rows
        elapsed_seconds = self.last["seconds_so_far"] + batch_seconds
        remaining_rows = max(self.landed_rows - processed_rows, 0)
        self.last = {
            "batch_id": progress.batchId,
            "input_rows": input_rows,
            "rows_done": processed_rows,
            "rows_left": remaining_rows,
            "state_rows": sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            "seconds": batch_seconds,
            "seconds_so_far": elapsed_seconds,
            "rows_per_second": (
                processed_rows / elapsed_seconds if elapsed_seconds else None
            ),
            "seconds_left": (
                remaining_rows * elapsed_seconds / processed_rows
                if processed_rows
                else None
            ),
        }
        log.info("%s: %s", self.name, self.last)
        with suppress(FileExistsError):
            files.create_json_file(
                self.run.spark, f"{self.folder}/{progress.batchId:010d}.json", self.last
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.query_run:
            self.has_ended.set()


@contextmanager
def track_progress(run: Run, name: str, table: str) -> Iterator[None]:
    """Track a stream that starts and stops within the block. Counting the source table only reads Parquet footers."""
    listener = ProgressListener(run, name, run.table(table).count())
    run.spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Events are delivered in order but on another thread, so the final progress event may still be pending.
        if listener.query_run:
            listener.has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        run.spark.streams.removeListener(listener)


def read_progress_log(run: Run, name: str) -> DataFrame:
    """Read the saved progress entries for a stream."""
    paths = files.glob_paths(run.spark, f"{run.store.root}/progress/{name}/*.json")
    return run.spark.read.load(paths, "json", to_ddl(PROGRESS_FIELDS), multiLine=True)
