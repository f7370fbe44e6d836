"""Job runs and their steps, including quarantine handling, step reports and the run log."""

import copy
import logging
import time
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fieldledger import files
from fieldledger.operators.staging import WriteResult, stage
from fieldledger.session import new_scratch_path
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.store import Commit, Store
from fieldledger.sources.responses import filter_valid_rows
from fieldledger.sources.schemas import SOURCE_SCHEMAS, to_ddl

log = logging.getLogger("fieldledger")

RUN_LOG_TABLE = "run_log"
QUARANTINE_TABLE = "quarantine"


class Run:
    """A job execution that reads from `input_dir` and writes to `output_dir` (a new scratch directory by default)."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
    ):
        if run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        self.spark = spark
        self.input_dir = input_dir
        self.store = Store(spark, output_dir or new_scratch_path(spark), input_dir)
        self._begin(run_time)

    def _begin(self, run_time: datetime) -> None:
        self.id = time.time_ns() // 1000
        self.time = run_time.astimezone(UTC)
        self.date = self.time.date()
        self._began = time.monotonic()

    def next(self) -> "Run":
        """Return a new run on the same directories, starting at `now()`."""
        next_run = copy.copy(self)
        next_run._begin(self.now())
        return next_run

    def table(self, name: str) -> DataFrame:
        """Read a table as of the last completed step."""
        return self.store.read(name)

    def now(self) -> datetime:
        """Return the run time plus the time elapsed since the run started."""
        return self.time + timedelta(seconds=time.monotonic() - self._began)

    @contextmanager
    def step(self, name: str) -> Iterator["Step"]:
        """Open a step whose outputs and report are committed atomically."""
        with Step(self, name) as step:
            yield step
            step.wait()
            step.remember(name, step.summary())
        log.info("%s: %s", name, step.summary())

    @contextmanager
    def sync_step(self, name: str, start: datetime | None = None) -> Iterator["Step"]:
        """Open a step that writes a run log entry on both success and failure."""
        start = start or self.now()
        try:
            with self.step(name) as step:
                yield step
                step.wait()
                end, counts = self.now(), step.counts()
                duration_seconds = (end - start).total_seconds()
                record_count = step.summary().get("records", counts["total"])
                step.report(
                    **counts,
                    run_time=self.time.isoformat(),
                    duration_seconds=duration_seconds,
                )
                step.report(
                    seconds_per_record=(
                        duration_seconds / record_count if record_count else None
                    )
                )
                self._log(step, name, start, end, success=True, **counts)
        except Exception:
            self.log_failure(name, start)
            raise

    def log_failure(self, name: str, start: datetime) -> None:
        with Commit(self.store) as commit:
            self._log(commit, name, start, self.now(), success=False)

    def save_document(self, kind: str, document: dict) -> None:
        """Write a run-level JSON document to `<kind>/<run id>.json`."""
        files.create_json_file(
            self.spark,
            f"{self.store.root}/{kind}/{self.id}.json",
            {"run_id": self.id} | document,
        )

    def _log(
        self, commit: Commit, name: str, start: datetime, end: datetime, **results: Any
    ) -> None:
        entry = {
            "run_id": self.id,
            "step_name": name,
            "start_time": start,
            "end_time": end,
        }
        entry["duration_seconds"] = (end - start).total_seconds()
        commit.log_line(
            RUN_LOG_TABLE,
            entry | results,
            DataType.fromDDL(to_ddl(SOURCE_SCHEMAS[RUN_LOG_TABLE])),
        )


class Step(Commit):
    """A commit that also quarantines invalid rows and collects metrics in a report."""

    def __init__(self, run: Run, name: str):
        super().__init__(run.store)
        self.run, self.name = run, name
        self._report: dict[str, Any] = {}
        self._created: list[int] = []
        self._updated: list[int] = []
        self._rejected: list[Future[WriteResult]] = []

    def report(self, **metrics: Any) -> None:
        """Add metrics to the report, which is logged and stored with the commit. Write futures resolve to row counts."""
        self._report |= metrics

    def count_written(self, created: int = 0, updated: int = 0) -> None:
        self._created.append(created)
        self._updated.append(updated)

    def counts(self) -> dict[str, int]:
        """Return the record counts for the run log. `errors` is the number of quarantined rows."""
        created = sum(self._created)
        updated = sum(self._updated)
        errors = sum(future.result().count for future in self._rejected)
        return {
            "total": created + updated,
            "created": created,
            "updated": updated,
            "errors": errors,
        }

    def summary(self) -> dict[str, Any]:
        row_counts = {
            name: value.result().count
            for name, value in self._report.items()
            if isinstance(value, Future)
        }
        return self._report | row_counts | {"errors": self.counts()["errors"]}

    def quarantine(self, df: DataFrame, source: str, reason: Column | str) -> None:
        """Append full rows to the quarantine table as JSON, with their source table and rejection reason."""
        rejected_df = df.select(
            F.lit(self.run.id).alias("run_id"),
            F.lit(self.name).alias("step_name"),
            F.lit(source).alias("source"),
            F.lit(reason).alias("reason"),
            F.to_json(F.struct("*"), {"timeZone": "UTC"}).alias("record"),
        )
        self._rejected.append(self.append(QUARANTINE_TABLE, rejected_df))

    def screen(self, parsed_df: DataFrame) -> DataFrame:
        """Stage parsed responses to avoid reparsing their bodies, quarantine invalid rows and return the valid ones."""
        staged = stage(parsed_df, {"bad": F.count("problem")})
        if staged.figures["bad"]:
            lineage_columns = [
                name
                for name in ("row_id", "fetched_at", "position")
                if name in parsed_df.columns
            ]
            invalid_df = staged.rows.filter(F.isnotnull("problem")).select(
                *lineage_columns, "problem", "bad_body"
            )
            self.quarantine(invalid_df, "api_responses", F.col("problem"))
        return filter_valid_rows(staged.rows)
