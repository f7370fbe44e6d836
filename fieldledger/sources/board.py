"""Parse status board snapshots into stages, sections and the ids they list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.json_search import (
    extract_ids_to_invoice,
    extract_integers_by_key,
)
from fieldledger.functions.json_values import (
    as_json_integer,
    get_json_string,
    get_json_value,
)
from fieldledger.sources.responses import (
    filter_by_endpoints,
    explode_items,
    parse_json_responses,
    mark_invalid_responses,
)

ENDPOINT = "status_board"

_STAGES_SCHEMA = "map<string, struct<sections: map<string, struct<params: struct<job_ids: array<variant>>>>>>"


def _extract_sections(stages: Column) -> Column:
    def extract_stage_sections(stage: Column) -> Column:
        def flatten_section(section: Column) -> Column:
            job_ids = F.array_compact(
                F.transform(section["value"]["params"]["job_ids"], as_json_integer)
            )
            return F.struct(
                stage["key"].alias("stage"),
                section["key"].alias("section"),
                job_ids.alias("job_ids"),
            )

        return F.transform(F.map_entries(stage["value"]["sections"]), flatten_section)

    sections = F.flatten(
        F.array_compact(F.transform(F.map_entries(stages), extract_stage_sections))
    )
    return F.filter(sections, lambda section: section["job_ids"].isNotNull())


def parse_board_snapshots(responses_df: DataFrame) -> DataFrame:
    """Return one row per snapshot, with the active sections that list jobs as `items` of (stage, section, job_ids)."""
    is_success = get_json_string("document", "$.result") == "success"
    stages = F.when(
        is_success, get_json_value("document", "$.value.active", _STAGES_SCHEMA)
    )
    error_reason = (
        F.when(F.isnull("document"), "invalid_json")
        .when(is_success, None)
        .otherwise("failed")
    )
    return mark_invalid_responses(
        parse_json_responses(responses_df, ENDPOINT).withColumn(
            "items", _extract_sections(stages)
        ),
        error_reason,
    )


def extract_job_ids_by_stage(responses_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of a `job_id` in an active `stage` and `section`."""
    listings_df = explode_items(parse_board_snapshots(responses_df)).select(
        "row_id",
        "fetched_at",
        "item.stage",
        "item.section",
        F.explode_outer("item.job_ids").alias("job_id"),
        "problem",
        "bad_body",
    )
    return listings_df.filter(F.isnotnull("job_id") | F.isnotnull("problem"))


def _search_snapshots(responses_df: DataFrame, search_expr: Column) -> DataFrame:
    snapshots_df = filter_by_endpoints(responses_df, ENDPOINT).withColumn(
        "items", search_expr
    )
    return explode_items(
        mark_invalid_responses(snapshots_df, F.when(F.isnull("items"), "invalid_json"))
    )


def extract_mentioned_job_ids(responses_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of a `job_id` anywhere in a snapshot."""
    mentions_df = _search_snapshots(
        responses_df, extract_integers_by_key("body", "job_ids")
    )
    return mentions_df.select(
        "row_id",
        "fetched_at",
        "team_id",
        F.col("item").alias("job_id"),
        "problem",
        "bad_body",
    )


def extract_waiting_ids(responses_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of a works order or invoice (`kind`, `id`) listed as waiting to be invoiced."""
    return _search_snapshots(responses_df, extract_ids_to_invoice("body")).select(
        "row_id", "fetched_at", "item.*", "problem", "bad_body"
    )
