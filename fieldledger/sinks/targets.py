"""The three target tables and their write operations.

A target that receives small updates is bucketed by its key. Records can then be matched without shuffling the
target, and only the affected buckets are read and rewritten.
"""

from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger import files
from fieldledger.functions.values import alias_columns, empty_if_null
from fieldledger.operators.merge import (
    align_to_schema,
    match_to_target,
    merge_changes,
    build_updated_columns,
    select_existing_columns,
    match_column_names,
)
from fieldledger.operators.staging import WriteResult, build_count_metrics, stage
from fieldledger.sinks.layouts import (
    BUCKET_COLUMN,
    PartitionLayout,
    register_bucketed_table,
)
from fieldledger.sinks.run import Run, Step
from fieldledger.sources.schemas import TARGET_SCHEMAS

# Temporary columns that jobs add alongside a target's own columns.
RESERVED_COLUMNS = (
    "outcome",
    "change",
    "changed",
    "found",
    "known",
    "version",
    "digits",
    "matched_by",
    "search_term",
)

# The bucket count is the power of two that keeps the average bucket under this size, clamped to the limits below.
BYTES_PER_BUCKET = 8 << 20
FEWEST_BUCKETS, MOST_BUCKETS = 16, 65_536
# Each bucket is matched by one task. If key skew makes one larger than this, the keys are reduced and shuffled instead.
LARGEST_BUCKET_BYTES = 512 << 20


@dataclass(frozen=True)
class TargetTable:
    name: str
    key: str
    status: str | None = None
    status_log: str | None = None

    @property
    def identity(self) -> list[str]:
        """The columns that identify a row. Includes the key because inserted rows have no record id yet."""
        return ["record_id", self.key]

    def read(self, run: Run) -> DataFrame:
        """Read the table for a job that will write to it, raising if it uses reserved column names."""
        return self._checked(run.table(self.name))

    def _checked(self, target_df: DataFrame) -> DataFrame:
        if conflicting_columns := match_column_names(
            RESERVED_COLUMNS, target_df.columns
        ):
            raise ValueError(
                f"Rename these columns of {self.name}: {', '.join(conflicting_columns)}"
            )
        return target_df

    def read_near(self, run: Run, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like `read`, but pruned to the buckets that can contain the keys in `rows`. Also returns `rows`."""
        folders, rows = self.folders_near(run, rows)
        return self.read_folders(run, folders), rows

    def read_folders(self, run: Run, folders: Sequence[str]) -> DataFrame:
        """Read the given bucket folders, or the whole table if it is not bucketed."""
        if not run.store.layout(self.name):
            return self.read(run)
        return self._checked(run.store.scan(self.name, folders).drop(BUCKET_COLUMN))

    def folders_near(self, run: Run, rows: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the folders that can contain the keys in `rows`, plus `rows`, staged if they had to be evaluated."""
        if not (layout := run.store.layout(self.name)):
            return run.store.folders(self.name), rows
        staged = stage(rows, {"buckets": F.collect_set(layout.bucket())})
        return run.store.partitions(self.name, staged.figures["buckets"]), staged.rows

    @contextmanager
    def keys(self, run: Run, folders: Sequence[str]) -> Iterator[DataFrame]:
        """Yield the ids, keys and statuses in the given folders, as a temporary bucketed table where possible."""
        keys_df = select_existing_columns(
            self.read_folders(run, folders),
            *filter(None, [*self.identity, self.status]),
        )
        layout = run.store.layout(self.name)
        if (
            layout
            and folders
            and all(
                files.size(run.spark, folder) <= LARGEST_BUCKET_BYTES
                for folder in folders
            )
        ):
            with register_bucketed_table(
                run.spark, folders, keys_df.schema, layout
            ) as bucketed_df:
                yield bucketed_df
        else:
            yield keys_df

    def fitting_layout(self, run: Run) -> PartitionLayout:
        """Return a layout bucketed by key, with a bucket count based on the table's current size."""
        size_bytes = sum(
            files.size(run.spark, folder) for folder in run.store.folders(self.name)
        )
        num_buckets = 1 << (size_bytes // BYTES_PER_BUCKET).bit_length()
        return PartitionLayout(
            BUCKET_COLUMN, self.key, min(max(num_buckets, FEWEST_BUCKETS), MOST_BUCKETS)
        )

    def changes_table(self, step_name: str) -> str:
        """Return the name of the table that holds a step's latest batch of records and their outcomes."""
        return f"changes/{step_name}/{self.name}"


JOBS = TargetTable("target_jobs", "job_number", "job_status", "job_status_changes")
INVOICES = TargetTable(
    "target_invoices", "invoice_number", "invoice_status", "invoice_status_changes"
)
MASTER_LIST = TargetTable("master_list", "job_number")


@dataclass(frozen=True)
class UpsertResult:
    """The upserted records, each with `record_id` and `outcome`, and a future for the target table write."""

    changes: DataFrame
    count: int
    table: Future[WriteResult]


def upsert(
    step: Step,
    target: TargetTable,
    records: DataFrame,
    source: str | None = None,
    erasable: Collection[str] = (),
    few: bool = False,
    only: Sequence[str] = ("created", "updated"),
) -> UpsertResult:
    """Upsert records, one per key, into the target and log status changes.

    Pass `source` for records from `deduplicate_source_records`; those with a `problem` are quarantined. A null
    keeps the existing value unless its column is in `erasable`. The whole table is rewritten unless `few` is
    set for a small batch, in which case only the affected buckets are. `only` restricts the outcomes applied.
    """
    run = step.run
    folders, records = (
        target.folders_near(run, records)
        if few
        else (run.store.folders(target.name), records)
    )
    with target.keys(run, folders) as keys_df:
        matched_df = match_to_target(
            records,
            keys_df,
            target.key,
            {"previous_status": target.status} if target.status else None,
        )
        if source:
            matched_df = matched_df.withColumn(
                "outcome", F.nvl2("problem", F.lit("rejected"), "outcome")
            )
        filtered_df = matched_df.filter(F.col("outcome").isin(*only, "rejected"))
        outcome_metrics = build_count_metrics(
            "outcome", "created", "updated", "rejected"
        )
        changes_result = step.replace(
            target.changes_table(step.name), filtered_df, outcome_metrics
        ).result()
    created_count, updated_count, rejected_count = changes_result.figures.values()
    step.count_written(created_count, updated_count)

    changes = _filter_accepted(changes_result.rows)
    # A temporary column such as `source` must not overwrite a manually added target column of the same name.
    updates_df = changes.select(
        "outcome", *match_column_names(changes.columns, TARGET_SCHEMAS[target.name])
    )
    merged_df = merge_changes(
        target.read_folders(run, folders),
        updates_df,
        target.key,
        erasable,
        untouched=not few,
    )
    write_future = _write_rows(step, target, merged_df, few)
    if target.status_log:
        status_log_result = (
            step.append(target.status_log, _build_status_changes(step, target, changes))
            if updated_count
            else 0
        )
        step.report(**{target.status_log: status_log_result})
    if rejected_count:
        step.quarantine(
            changes_result.rows.filter(F.isnotnull("problem")).drop(target.key),
            source,
            F.col("problem"),
        )
    return UpsertResult(changes, created_count + updated_count, write_future)


def read_last_changes(run: Run, target: TargetTable, step_name: str) -> DataFrame:
    """Read the records that a completed step last wrote to the target."""
    return _filter_accepted(run.table(target.changes_table(step_name)))


def _filter_accepted(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("outcome") != "rejected")


def _build_status_changes(
    step: Step, target: TargetTable, changes: DataFrame
) -> DataFrame:
    status_changed = (F.col("outcome") == "updated") & (
        empty_if_null("previous_status") != F.col(target.status)
    )
    return changes.filter(status_changed).select(
        target.key,
        "previous_status",
        F.col(target.status).alias("new_status"),
        F.lit(step.run.time).alias("changed_at"),
        F.lit(step.run.id).alias("run_id"),
        F.lit(step.name).alias("step_name"),
    )


def update_in_place(
    step: Step,
    target: TargetTable,
    rows: DataFrame,
    outcome: Column,
    outcomes: Sequence[str],
    few: bool = False,
) -> DataFrame:
    """Write existing rows back, applying the fields of the `found` struct column where the outcome is 'updated'.

    Reports the row count for each of `outcomes` and returns the written rows with their outcome.
    """
    schema = target.read_folders(step.run, []).schema
    classified_df = rows.withColumn("outcome", outcome)
    classified_df = classified_df.withColumn(
        "found", F.when(F.col("outcome") == "updated", F.col("found"))
    )
    updated_df = classified_df.select(
        *alias_columns(build_updated_columns(classified_df, "found", schema)), "outcome"
    )
    write_result = _write_rows(
        step, target, updated_df, few, build_count_metrics("outcome", *outcomes)
    ).result()
    step.count_written(updated=write_result.figures["updated"])
    step.report(records=write_result.count, outcomes=write_result.figures)
    return write_result.rows


def append_records(step: Step, target: TargetTable, records: DataFrame) -> WriteResult:
    """Append records to the target without checking for existing keys."""
    write_result = step.append(
        target.name, align_to_schema(records, step.run.table(target.name).schema)
    ).result()
    step.count_written(created=write_result.count)
    return write_result


def _write_rows(
    step: Step,
    target: TargetTable,
    rows: DataFrame,
    few: bool,
    figures: dict[str, Column] | None = None,
) -> Future[WriteResult]:
    if few:
        return step.in_background(_replace_buckets, step, target, rows, figures)
    return overwrite_target(step, target, rows, figures)


def overwrite_target(
    step: Step,
    target: TargetTable,
    rows: DataFrame,
    figures: dict[str, Column] | None = None,
) -> Future[WriteResult]:
    """Overwrite the target with `rows`, which include an `outcome` column. A bucketed target stays bucketed."""
    layout = step.store.layout(target.name) and target.fitting_layout(step.run)
    return step.replace(target.name, rows, figures, audit=["outcome"], layout=layout)


def _replace_buckets(
    step: Step, target: TargetTable, rows: DataFrame, figures: dict[str, Column] | None
) -> WriteResult:
    """Upsert rows on the identity columns, rewriting only the affected buckets. An unbucketed table becomes bucketed."""
    run = step.run
    layout = step.store.layout(target.name)
    staged = stage(
        rows,
        (figures or {})
        | ({BUCKET_COLUMN: F.collect_set(layout.bucket())} if layout else {}),
    )
    folders = (
        step.store.partitions(target.name, staged.figures.pop(BUCKET_COLUMN))
        if layout
        else []
    )
    if staged.count:
        changed_keys_df = staged.rows.select(F.struct(*target.identity).alias("change"))
        join_condition = [
            F.equal_null(name, f"change.{name}") for name in target.identity
        ]
        unchanged_df = target.read_folders(run, folders).join(
            changed_keys_df, join_condition, "anti"
        )
        merged_df = unchanged_df.unionByName(staged.rows.drop("outcome"))
        step.claim(target.name)
        if layout:
            step.append(target.name, merged_df, instead_of=folders)
        else:
            step.replace(target.name, merged_df, layout=target.fitting_layout(run))
    return staged


def ensure_bucketed(step: Step, target: TargetTable) -> PartitionLayout:
    """Rewrite the target bucketed by its key, unless it already has the right number of buckets."""
    layout = target.fitting_layout(step.run)
    if layout != step.store.layout(target.name):
        step.replace(target.name, target.read(step.run), layout=layout)
    return layout
