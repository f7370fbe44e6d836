"""Full syncs of the jobs and invoices tables.

A run is identified by its run time. Rerunning with the same run time and output directory skips
steps that were already committed, so a resumed run produces the same result as an uninterrupted one.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.job_fields import (
    document_columns,
    merge_with_summary,
    summary_columns,
)
from fieldledger.functions.job_numbers import job_number
from fieldledger.functions.values import alias_columns
from fieldledger.operators.dedupe import first_per_key
from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.merge import deduplicate_source_records, match_to_target
from fieldledger.plans.invoices.document_sync import write_job_invoices
from fieldledger.plans.invoices.list_sync import write_invoice_lists
from fieldledger.plans.jobs import sync as job_sync
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run, Step, log
from fieldledger.sinks.store import Commit
from fieldledger.sinks.targets import (
    INVOICES,
    JOBS,
    TargetTable,
    read_last_changes,
    upsert,
)
from fieldledger.sources.documents import get_latest_documents
from fieldledger.sources.job_lists import extract_listed_jobs
from fieldledger.sources.responses import LISTING_ORDER
from fieldledger.sources.tables import create_literal_df

FULL_STEPS = {
    "active-jobs": (JOBS, job_sync.write_active_jobs),
    "board-jobs": (JOBS, job_sync.write_board_jobs),
    "invoices": (INVOICES, write_job_invoices),
}
WEEKLY_STEPS = {
    "weekly-all-board-jobs": (JOBS, job_sync.write_all_board_ids),
    "weekly-board-jobs": (JOBS, job_sync.write_board_jobs),
    "weekly-invoice-lists": (INVOICES, write_invoice_lists),
}
_TABLE_NAMES = {JOBS: "jobs", INVOICES: "invoices"}


class _ResumableRun(Run):
    def once(
        self,
        name: str,
        target: TargetTable,
        write_fn: Callable[[Step], object],
        later: Sequence[str] = (),
    ) -> dict:
        """Run a step unless it has already completed for this run time, and return its report.

        `later` lists the subsequent steps that write to the same table. Any that completed while this step
        was failing are rolled back first, then their saved records are replayed on top of its result,
        all in a single commit.
        """
        if self._is_done(name):
            return self.store.progress(name)
        steps_to_replay = [
            later_step for later_step in later if self._is_done(later_step)
        ]
        start = self.now()
        if not steps_to_replay:
            self._do(name, target, write_fn)
            return self.store.progress(name)
        try:
            with self.store.as_one_commit():
                for later_step in reversed(steps_to_replay):
                    self._take_back(later_step, target)
                self._do(name, target, write_fn)
                for later_step in steps_to_replay:
                    self._put_back(later_step, target)
        except Exception:
            self.log_failure(name, start)
            raise
        return self.store.progress(name)

    def _is_done(self, name: str) -> bool:
        return (self.store.progress(f"{name}/undo") or {}).get(
            "run_time"
        ) == self.time.isoformat()

    def _do(
        self, name: str, target: TargetTable, write_fn: Callable[[Step], object]
    ) -> None:
        with self.sync_step(name) as step:
            # Register the pre-step snapshots as tables so their directories are never treated as unreferenced.
            for table in (target.name, target.status_log):
                step.point(f"before/{name}/{table}", self.store.describe(table))
            step.remember(
                f"{name}/undo", {"run_time": self.time.isoformat(), "commit": step.id}
            )
            write_fn(step)

    def _take_back(self, name: str, target: TargetTable) -> None:
        """Roll the tables back to their pre-step snapshots, unless another job has written to them since."""
        with Commit(self.store) as commit:
            snapshots = {
                table: f"before/{name}/{table}"
                for table in (target.name, target.status_log)
            }
            modified_tables = [
                table
                for table in snapshots
                if self.store.folders(table) != self.store.folders(snapshots[table])
            ]
            step_commit_id = self.store.progress(f"{name}/undo")["commit"]
            if all(
                (self.store.describe(table) or {}).get("commit") == step_commit_id
                for table in modified_tables
            ):
                for table in modified_tables:
                    commit.point(table, self.store.describe(snapshots[table]))

    def _put_back(self, name: str, target: TargetTable) -> None:
        def replay_saved_records(step: Step) -> None:
            step.report(**self.store.progress(name))
            records_df = read_last_changes(self, target, name).drop(
                "record_id", "previous_status", "outcome"
            )
            upsert(step, target, records_df, erasable=["created_date"])

        self._do(name, target, replay_saved_records)


def full_sync_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    only: str | None = None,
) -> DataFrame:
    """Sync active jobs, board jobs and job invoices sequentially, and return one row per step plus an 'all' total.

    A failed step is logged and the remaining steps still run. `only` selects a single step to run.
    """
    if only is not None and only not in FULL_STEPS:
        raise ValueError(f"only must be one of {', '.join(FULL_STEPS)}, not {only!r}")
    run = _ResumableRun(spark, input_dir, output_dir, run_time)
    count_columns = ("total", "created", "updated")
    step_results = []
    for name in [only] if only else FULL_STEPS:
        start, (target, write_fn) = run.now(), FULL_STEPS[name]
        target_steps = [
            step_name
            for step_name, (step_target, _) in FULL_STEPS.items()
            if step_target == target
        ]
        try:
            report = run.once(
                name,
                target,
                write_fn,
                later=target_steps[target_steps.index(name) + 1 :],
            ) | {"success": True}
        except Exception as error:
            log.exception("Step %s failed", name)
            report = dict.fromkeys(count_columns, 0) | {
                "success": False,
                "error": str(error),
            }
            report["duration_seconds"] = (run.now() - start).total_seconds()
        step_results.append({"step_name": name} | report)

    totals = {
        metric: sum(result[metric] for result in step_results)
        for metric in (*count_columns, "duration_seconds")
    }
    step_results.append(
        {
            "step_name": "all",
            "success": all(result["success"] for result in step_results),
        }
        | totals
    )
    run.save_document(
        "full_sync_results",
        {"start_time": run.time, "end_time": run.now(), "steps": step_results},
    )

    column_types = {
        "step_name": "string",
        **dict.fromkeys(count_columns, "bigint"),
        "success": "boolean",
    }
    return create_literal_df(
        spark, column_types | {"duration_seconds": "double"}, step_results
    )


def weekly_full_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync all board IDs, board stages and invoice lists sequentially, and return every key in both tables.

    The run stops at the first failed step. Its timings are only recorded once all steps have completed.
    """
    run = _ResumableRun(spark, input_dir, output_dir, run_time)
    reports = {
        name: run.once(name, target, write_fn)
        for name, (target, write_fn) in WEEKLY_STEPS.items()
    }
    duration_seconds = sum(report["duration_seconds"] for report in reports.values())
    timings = {
        "start_time": run.time,
        "end_time": run.now(),
        "duration_seconds": duration_seconds,
    }
    run.save_document("weekly_sync_results", timings | {"steps": reports})
    return _summarize_final_keys(run, JOBS).union(_summarize_final_keys(run, INVOICES))


def _summarize_final_keys(run: Run, target: TargetTable) -> DataFrame:
    target_steps = [
        name for name, (step_target, _) in WEEKLY_STEPS.items() if step_target == target
    ]
    change_dfs = [
        read_last_changes(run, target, name).select(target.key, "outcome")
        for name in target_steps
    ]
    # A key created by one step and updated by the next is new to this run; min() picks 'created' as it sorts first.
    outcomes_df = (
        reduce(DataFrame.union, change_dfs)
        .groupBy(target.key)
        .agg(F.min("outcome").alias("outcome"))
    )
    keys_df = (
        run.table(target.name)
        .filter(F.col(target.key) != "")
        .groupBy(target.key)
        .agg(
            F.min_by(target.status, F.struct(F.isnull("record_id"), "record_id")).alias(
                "status"
            ),
            F.count("*").alias("row_count"),
        )
    )
    return keys_df.join(outcomes_df, target.key, "left").select(
        F.lit(_TABLE_NAMES[target]).alias("table_name"),
        F.col(target.key).alias("business_key"),
        "status",
        "row_count",
        F.ifnull("outcome", F.lit("untouched")).alias("outcome"),
    )


def fast_full_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync active jobs, board jobs and invoice lists concurrently, and return the upserted keys.

    Each table is written once. A listed job is enriched from its document only if it is new. When
    a job number appears in both job branches, the board record takes precedence.
    """
    run = _ResumableRun(spark, input_dir, output_dir, run_time)
    with ThreadPoolExecutor(max_workers=1) as executor:
        thread_target = inheritable_thread_target(spark)(run.once)
        invoices_future = executor.submit(
            thread_target, "fast-invoice-lists", INVOICES, write_invoice_lists
        )
        reports = {
            "jobs": run.once("fast-jobs", JOBS, _write_job_branches),
            "invoices": invoices_future.result(),
        }
    run.save_document(
        "fast_sync_results", {"start_time": run.time, "end_time": run.now()} | reports
    )

    jobs_df = read_last_changes(run, JOBS, "fast-jobs")
    invoices_df = read_last_changes(run, INVOICES, "fast-invoice-lists").withColumn(
        "branch", F.lit("invoices")
    )
    upserted_dfs = [
        changes_df.select(
            F.lit(_TABLE_NAMES[target]), target.key, "branch", target.status, "outcome"
        )
        for target, changes_df in ((JOBS, jobs_df), (INVOICES, invoices_df))
    ]
    return reduce(DataFrame.union, upserted_dfs).toDF(
        "table_name", "business_key", "branch", "status", "outcome"
    )


def _write_job_branches(step: Step) -> None:
    active_future = step.in_background(_build_active_jobs_branch, step)
    board_df = job_sync.deduplicate_by_job_number(
        job_sync.board_records(step)
    ).withColumn("branch", F.lit("board"))
    combined_df = board_df.unionByName(
        active_future.result().withColumn("branch", F.lit("active")),
        allowMissingColumns=True,
    )
    deduplicated_df = first_per_key(
        combined_df, ["job_number"], [F.col("branch") != "board"]
    )
    changes_df = upsert(step, JOBS, deduplicated_df, erasable=["created_date"]).changes
    step.report(
        branches=[
            row.asDict()
            for row in changes_df.groupBy("branch", "outcome").count().collect()
        ]
    )


def _build_active_jobs_branch(step: Step) -> DataFrame:
    run = step.run
    listed_df = extract_listed_jobs(run.table("api_responses")).withColumn(
        "job_number", job_number()
    )
    valid_df = step.screen(
        match_to_target(
            deduplicate_source_records(listed_df, JOBS.key, LISTING_ORDER),
            run.table(JOBS.name),
            JOBS.key,
        )
    )
    is_new = F.col("outcome") == "created"
    documents_df = get_latest_documents(run.table("job_details")).select(
        "job_id", "job"
    )
    new_jobs_df = join_lookup(
        valid_df.filter(is_new), documents_df, "job_id", spread_by="job_number"
    )
    record_columns = document_columns(merge_with_summary("job"), run.date) | {
        "job_number": "job_number"
    }
    enriched_df = new_jobs_df.select(*alias_columns(record_columns))
    existing_jobs_df = valid_df.filter(~is_new).select(
        *alias_columns(summary_columns(run.date))
    )
    return enriched_df.unionByName(existing_jobs_df, allowMissingColumns=True)
