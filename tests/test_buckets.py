"""Test that a bucketed target is joined without being shuffled and that small upserts rewrite only affected buckets."""

import re

import pytest
from pyspark.sql import functions as F

import fieldledger
from fieldledger.operators.merge import match_to_target
from fieldledger.sinks import targets
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import JOBS
from fieldledger.sources.tables import create_literal_df
from tests.building import add_input_file, make_job_page, collect_sorted_rows


@pytest.fixture
def stored(make_input) -> str:
    jobs = [
        {"job_number": f"NW-{number}", "job_status": "Won"} for number in range(300)
    ]
    edge_case_jobs = [
        {"job_number": job_number, "job_status": "Odd"}
        for job_number in ("NW-7", "", None)
    ]
    return make_input(
        target_jobs=jobs + edge_case_jobs,
        job_feed=[{"internal_id": "NW-7", "job_status": "Paid"}],
    )


def test_match_to_target_shuffles_only_source_records(spark, stored, output, capsys):
    fieldledger.sync_feed_jobs(spark, stored, output)
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    run = Run(no_broadcast_spark, stored, output)
    source_df = no_broadcast_spark.range(200, 400).select(
        F.concat(F.lit("NW-"), "id").alias("job_number")
    )
    with JOBS.keys(run, run.store.folders(JOBS.name)) as target_keys:
        matched_df = match_to_target(
            source_df, target_keys, JOBS.key, {"previous_status": "job_status"}
        )
        matched_df.explain()
        assert (
            collect_sorted_rows(matched_df, "outcome")
            == ["created"] * 100 + ["updated"] * 100
        )
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and re.findall(
        r"Exchange .*\n.*?(Project|Range|Sort|Window)", plan
    ) == ["Project"]
    assert (
        plan.index("Exchange") < plan.index("Range") < plan.index("Window")
        and not no_broadcast_spark.catalog.listTables()
    )


def test_oversized_bucket_falls_back_to_shuffle(
    spark, stored, output, monkeypatch, capsys
):
    fieldledger.sync_feed_jobs(spark, stored, output)
    monkeypatch.setattr(targets, "LARGEST_BUCKET_BYTES", 100)
    run = Run(spark, stored, output)
    with JOBS.keys(run, run.store.folders(JOBS.name)) as target_keys:
        matched_df = match_to_target(
            spark.sql("SELECT 'NW-7' AS job_number"), target_keys, JOBS.key
        )
        matched_df.explain("formatted")
        assert collect_sorted_rows(matched_df, "record_id") == [8]
    assert re.search(
        r"Exchange \(\d+\)\n[\s:]+\+- WindowGroupLimit", capsys.readouterr().out
    )


def test_small_upserts_read_and_rewrite_only_affected_buckets(
    spark, stored, output, store, monkeypatch
):
    fieldledger.sync_feed_jobs(spark, stored, output)
    expected = dict(
        collect_sorted_rows(
            store().read(JOBS.name).filter("job_status <> 'Odd'"),
            "job_number",
            "job_status",
        )
    )
    scanned_folder_counts = []
    original_scan = fieldledger.Store.scan

    def scan_spy(self, name: str, folders: list[str]):
        scanned_folder_counts.append(len(folders))
        return original_scan(self, name, folders)

    for job_number in ("NW-7", "NW-299", "NW-1000", "NW-1000"):
        folders_before = set(store().folders(JOBS.name))
        change = {
            "job_number": job_number,
            "job_status": f"Step {len(scanned_folder_counts)}",
        }
        with monkeypatch.context() as patch, Run(spark, stored, output).step(
            "change"
        ) as step:
            patch.setattr(fieldledger.Store, "scan", scan_spy)
            targets.upsert(
                step,
                JOBS,
                create_literal_df(spark, dict.fromkeys(change, "string"), [change]),
                few=True,
            )
        assert (
            len(folders_before) == 16
            and len(folders_before - set(store().folders(JOBS.name))) == 1
            and set(scanned_folder_counts) <= {0, 1}
        )
        expected[job_number] = change["job_status"]
    assert collect_sorted_rows(store().read(JOBS.name), "job_status").count("Odd") == 3
    assert collect_sorted_rows(
        store().read(JOBS.name).filter("job_status <> 'Odd'"),
        "job_number",
        "job_status",
    ) == sorted(expected.items())


def test_appends_and_full_rewrites_preserve_bucketing_and_bucket_count_scales_with_size(
    spark, stored, output, store, monkeypatch
):
    add_input_file(
        stored,
        "api_responses",
        [make_job_page({"internal_id": "NW-new", "job_status": "Won"})],
    )
    fieldledger.sync_feed_jobs(spark, stored, output)
    fieldledger.append_active_jobs(spark, stored, output)
    assert len(store().folders(JOBS.name)) == 17

    monkeypatch.setattr(targets, "BYTES_PER_BUCKET", 4096)
    synced_df = fieldledger.sync_active_jobs(spark, stored, output)
    assert collect_sorted_rows(
        synced_df.filter("outcome <> 'untouched'"), "job_number", "outcome"
    ) == [("NW-new", "updated")]
    assert (
        store().layout(JOBS.name).buckets > 16
        and store().read(JOBS.name).count() == 304
    )
    assert collect_sorted_rows(
        fieldledger.sync_feed_jobs(spark, stored, output), "record_id", "status_changed"
    ) == [(8, False)]
    assert collect_sorted_rows(
        store().read("job_status_changes"), "job_number", "new_status"
    ) == [("NW-7", "Paid")]
