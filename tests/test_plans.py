"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

import fieldledger
from fieldledger.operators import lookup
from fieldledger.plans.jobs.history import build_status_intervals
from fieldledger.sources.feed import filter_from_first_change
from fieldledger.sources.raw import parse_job, parse_typed_responses
from fieldledger.sources.responses import parse_json_responses
from fieldledger.sources.schemas import SOURCE_SCHEMAS, to_ddl
from fieldledger.sources.tables import read_table
from tests.building import at, collect_sorted_rows
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_latest_row_selection_limits_rows_before_shuffle_and_prunes_columns(
    spark, awkward_input, plan_of
):
    plan = plan_of(fieldledger.modification_date_coverage(spark, awkward_input))
    assert re.search(r"Exchange \(\d+\)\n\s+\+- WindowGroupLimit", plan)
    assert "PushedFilters: [IsNotNull(job_id)]" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,fetched_at:timestamp,job_id:bigint,date_last_modified:string>"
        in plan
    )


def test_job_record_shuffles_each_table_once_and_prunes_contacts_and_invoices(
    spark, sample_data, plan_of
):
    plan = plan_of(fieldledger.job_record(spark, str(sample_data / "sf0.01")))
    assert plan.count("Arguments: hashpartitioning") == 2
    assert "EqualTo(api_result,success)" in plan
    assert not re.search(r"ReadSchema: .*(contact|invoices)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sync_board_jobs",
        "sync_candidate_invoices",
        "sync_incremental_jobs",
        "upsert_master_rows",
        "refresh_master_list",
    ],
)
def test_sync_writes_prune_nested_fields_and_avoid_cartesian_joins(
    spark, awkward_input, monkeypatch, plan_of, name
):
    written_dfs = []
    original_observe = type(spark.range(0)).observe
    monkeypatch.setattr(
        type(spark.range(0)),
        "observe",
        lambda df, *args: written_dfs.append(df) or original_observe(df, *args),
    )
    written_dfs.append(getattr(fieldledger, name)(spark, awkward_input))

    plans = "".join(map(plan_of, written_dfs))
    field_counts = [
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*payload.*)", plans)
    ]
    assert (
        field_counts
        and max(field_counts) < to_ddl(SOURCE_SCHEMAS["job_details"]).count("` ") / 3
    )
    assert not re.search("Cartesian|NestedLoop", plans)


def test_status_history_shuffles_feed_once(spark, awkward_input, plan_of):
    plan = plan_of(build_status_intervals(read_table(spark, awkward_input, "job_feed")))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_incremental_read_scans_only_polls_since_first_change(
    spark, make_input, plan_of
):
    modified_dates = ["2025-06-01", "2025-06-29T13:00:00-11:00", "2025-06-02"]
    polls = [
        {"fetched_at": at(minute), "date_last_modified": text}
        for minute, text in enumerate(modified_dates)
    ]
    recent_df = filter_from_first_change(
        read_table(spark, make_input(job_feed=polls), "job_feed"), at(-24 * 60)
    )
    assert collect_sorted_rows(recent_df, "row_id") == [2, 3]
    assert "GreaterThanOrEqual(fetched_at," in plan_of(recent_df)


def test_response_body_is_parsed_once(spark, awkward_input, plan_of):
    assert (
        plan_of(fieldledger.board_section_counts(spark, awkward_input)).count(
            "parseJson(concat("
        )
        == 1
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                plan_of(fieldledger.board_vocabulary(spark, awkward_input)),
            )
        )
        == 1
    )


def test_job_schema_is_applied_once_rather_than_per_field(
    spark, awkward_input, plan_of
):
    documents_df = parse_typed_responses(
        read_table(spark, awkward_input, "record_responses"), "job_document"
    ).select("record")
    snapshots_df = parse_json_responses(
        read_table(spark, awkward_input, "api_responses"), "job_snapshot"
    )
    for jobs_df in (documents_df, snapshots_df.select(parse_job("$").alias("job"))):
        assert plan_of(jobs_df).count("StructField(long_description,VariantType") == 1


@pytest.mark.parametrize("name", ["sync_job_slice", "backfill_recent_contacts"])
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward_input, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(
        getattr(fieldledger, name)(session, awkward_input), name, awkward_input
    )
