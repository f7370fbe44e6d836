"""Test record counts, failure handling and resumption in multi-step runs."""

import json
import shutil
from pathlib import Path

import pytest

import fieldledger
from fieldledger.plans.runs import full, incremental
from tests.building import (
    add_input_file,
    at,
    board,
    make_document,
    make_job_page,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, to_row_multiset


def raise_runtime_error(*_: object) -> None:
    raise RuntimeError("made to fail")


def read_json_documents(output_dir: str, kind: str) -> list[dict]:
    return [
        json.loads(path.read_text())
        for path in sorted(Path(output_dir, kind).glob("*.json"))
    ]


@pytest.fixture
def small_business(make_input) -> str:
    changed_job = {
        "job_id": 1,
        "internal_id": "NW-1",
        "job_status": "Paid",
        "date_last_modified": "2025-06-30T12:00:00Z",
    }
    return make_input(
        api_responses=[
            make_job_page({"internal_id": "NW-1", "job_status": "Won"}),
            board(job_ids=[1]),
        ],
        job_feed=[changed_job],
        job_details=[
            make_document(
                1,
                {"invoices": [{"id": 7}]},
                internal_id="NW-1",
                job_status="Paid",
                main_contact={},
            )
        ],
    )


def test_full_sync_continues_after_failure_and_resumes_from_failed_step(
    spark, small_business, output, store, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setitem(full.FULL_STEPS, "board-jobs", (full.JOBS, raise_runtime_error))
        failed_run_df = fieldledger.full_sync_run(spark, small_business, output)
    assert collect_sorted_rows(failed_run_df.filter("NOT success"), "step_name") == [
        "all",
        "board-jobs",
    ]
    assert (
        read_json_documents(output, "full_sync_results")[0]["steps"][1]["error"]
        == "made to fail"
    )

    resumed_run_df = fieldledger.full_sync_run(spark, small_business, output)
    assert collect_sorted_rows(
        resumed_run_df, "step_name", "created", "updated", "success"
    ) == [
        ("active-jobs", 1, 0, True),
        ("all", 2, 1, True),
        ("board-jobs", 0, 1, True),
        ("invoices", 1, 0, True),
    ]
    assert collect_sorted_rows(
        store().read("job_status_changes"), "previous_status", "new_status"
    ) == [("Won", "Paid")]
    runs_df = fieldledger.run_log_rollup(spark, small_business, output)
    assert collect_sorted_rows(runs_df, "step_count", "success") == [
        (1, True),
        (3, False),
    ]


def test_run_resumed_after_any_failed_step_matches_uninterrupted_run(
    spark, awkward_input, tmp_path, monkeypatch
):
    def run_and_collect(output_dir: Path) -> list:
        counts_df = fieldledger.full_sync_run(
            spark, awkward_input, str(output_dir)
        ).drop("duration_seconds")
        store = fieldledger.Store(spark, str(output_dir))
        table_names = [
            "target_jobs",
            "target_invoices",
            "job_status_changes",
            "invoice_status_changes",
            "quarantine",
        ]
        return [
            to_row_multiset(counts_df),
            *(to_row_multiset(store.read(name).drop("run_id")) for name in table_names),
        ]

    expected = run_and_collect(tmp_path / "unbroken")
    for step_name, (target, _) in full.FULL_STEPS.items():
        with monkeypatch.context() as patch:
            patch.setitem(full.FULL_STEPS, step_name, (target, raise_runtime_error))
            fieldledger.full_sync_run(spark, awkward_input, str(tmp_path / step_name))
        with monkeypatch.context() as patch:
            for completed_step in full.FULL_STEPS.keys() - {step_name}:
                patch.setitem(
                    full.FULL_STEPS,
                    completed_step,
                    (full.FULL_STEPS[completed_step][0], raise_runtime_error),
                )
            assert run_and_collect(tmp_path / step_name) == expected


def test_resume_survives_unused_folder_cleanup_and_never_exposes_rolled_back_table(
    spark, small_business, output, store, monkeypatch
):
    monkeypatch.delitem(full.FULL_STEPS, "invoices")
    fieldledger.sync_active_jobs(spark, small_business, output)
    with monkeypatch.context() as patch:
        patch.setitem(full.FULL_STEPS, "active-jobs", (full.JOBS, raise_runtime_error))
        fieldledger.full_sync_run(spark, small_business, output)
        fieldledger.full_sync_run(spark, small_business, output)
    assert (
        collect_sorted_rows(store().read("run_log").filter("NOT success"), "step_name")
        == ["active-jobs"] * 2
    )
    for folder in store().unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))

    def check_published_table_and_write(step) -> None:
        assert collect_sorted_rows(store().read("target_jobs"), "job_status") == [
            "Paid"
        ]
        full.job_sync.write_active_jobs(step)

    monkeypatch.setitem(
        full.FULL_STEPS, "active-jobs", (full.JOBS, check_published_table_and_write)
    )
    version = store().refresh()["version"]
    assert (
        collect_sorted_rows(
            fieldledger.full_sync_run(spark, small_business, output), "success"
        )
        == [True] * 3
    )
    assert store().refresh()["version"] == version + 1
    assert collect_sorted_rows(
        store().read("job_status_changes"), "previous_status", "new_status"
    ) == [("Won", "Paid")]


def test_step_completed_out_of_order_does_not_overwrite_later_step(
    spark, small_business, output, store, monkeypatch
):
    monkeypatch.delitem(full.FULL_STEPS, "invoices")
    fieldledger.full_sync_run(spark, small_business, output, only="board-jobs")
    fieldledger.full_sync_run(spark, small_business, output)
    assert collect_sorted_rows(store().read("target_jobs"), "job_status") == ["Paid"]


def test_estimated_pending_counts_match_records_written_per_step(
    spark, awkward_input, output, store
):
    def get_pending_counts() -> dict:
        estimate_df = fieldledger.sync_time_estimate(spark, awkward_input, output)
        return dict(collect_sorted_rows(estimate_df, "step_name", "pending_records"))

    expected = get_pending_counts()
    fieldledger.full_sync_run(spark, awkward_input, output)
    fieldledger.backfill_recent_contacts(spark, awkward_input, output)
    assert {
        name: store().progress(name)["total"] for name in expected
    } == expected and all(expected.values())
    assert get_pending_counts() == dict.fromkeys(expected, 0)


def test_fast_sync_writes_invoices_even_if_jobs_step_fails(
    spark, small_business, output, store, monkeypatch
):
    monkeypatch.setattr(full.job_sync, "board_records", raise_runtime_error)
    with pytest.raises(RuntimeError):
        fieldledger.fast_full_sync(spark, small_business, output)
    log_entries = collect_sorted_rows(store().read("run_log"), "step_name", "success")
    assert log_entries == [("fast-invoice-lists", True), ("fast-jobs", False)]
    assert "target_jobs" not in store().tables()


def test_incremental_sync_advances_watermark_only_on_success(
    spark, small_business, output, store, monkeypatch
):
    existing_job = {
        "job_number": "NW-1",
        "site_address": "kept",
        "main_contact_name": "old",
    }
    add_input_file(small_business, "target_jobs", [existing_job])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(incremental, "_write_invoices", raise_runtime_error)
        incremental.incremental_sync(spark, small_business, output)
    assert store().tables() == ["run_log"]

    retry_result = incremental.incremental_sync(spark, small_business, output, at(5))
    assert (retry_result.jobs.count(), retry_result.invoices.count()) == (1, 1)
    jobs_df = store().read("target_jobs")
    assert collect_sorted_rows(
        jobs_df, "job_status", "site_address", "main_contact_name"
    ) == [("Paid", "kept", "")]

    noop_result = incremental.incremental_sync(spark, small_business, output, at(20))
    assert noop_result.jobs.isEmpty() and noop_result.invoices.isEmpty()
    assert store().progress("incremental")["since"] == at(5).isoformat()
    assert collect_sorted_rows(
        store().read("run_log").filter("success"), "start_time"
    ) == [at(5), at(20)]
    assert_same_rows(store().read("target_jobs"), jobs_df)
