"""Test schema drift detection against a pure-Python reference. Response bodies are synthetic, with deliberate type errors."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, DataType, StructType

import fieldledger
from fieldledger.sources.raw import TABLE_BY_ENDPOINT, get_record_schema, get_json_name
from tests.building import at, make_response, collect_sorted_rows


def fits_declared_type(value: object, declared_type: DataType) -> bool:
    type_name = declared_type.simpleString()
    if type_name == "boolean" or isinstance(value, bool | dict | list):
        return type_name == "boolean" and isinstance(value, bool)
    if type_name == "string":
        return isinstance(value, str | int)
    if isinstance(value, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return False
    return abs(Decimal(value)) < 10**14 and (
        type_name != "bigint" or Decimal(value) % 1 == 0
    )


def walk(
    value: object, declared_type: DataType, path: str
) -> Iterator[tuple[str, str]]:
    if isinstance(declared_type, StructType) and isinstance(value, dict):
        yield path, "fits"
        field_types = {
            get_json_name(declared_type, field.name): field.dataType
            for field in declared_type
        }
        for key, child in value.items():
            child_path = f"{path}.{key}" if path else key
            if child is not None:
                yield from (
                    walk(child, field_types[key], child_path)
                    if key in field_types
                    else [(child_path, "unmapped")]
                )
    elif isinstance(declared_type, ArrayType) and isinstance(value, list):
        yield path, "fits"
        for child in value:
            if child is not None:
                yield from walk(child, declared_type.elementType, f"{path}[]")
    elif isinstance(declared_type, StructType | ArrayType):
        yield path, (
            "fits"
            if path == "jobCard.job.site_address" and isinstance(value, str)
            else "retyped"
        )
    else:
        yield path, "fits" if fits_declared_type(value, declared_type) else "retyped"


def extract_records(row: dict) -> list[dict]:
    try:
        body = json.loads(row["body"] or "", parse_float=Decimal)
    except ValueError:
        return []
    endpoint = row["endpoint"]
    if (
        not isinstance(body, dict)
        or row["search_term" if endpoint == "job_search" else "asked_id"] is None
    ):
        return []
    if endpoint != "job_document" and body.get("result") not in (None, "success"):
        return []
    fallback = {"works_order": body, "invoice": body.get("invoice", body)}.get(endpoint)
    candidates = [body.get("value", fallback)]
    if endpoint == "job_search":
        candidates = isinstance(candidates[0], dict) and candidates[0].get("job")
    return (
        [record for record in candidates if isinstance(record, dict)]
        if isinstance(candidates, list)
        else []
    )


def test_drift_on_sample_data_matches_reference_implementation(
    spark, sample_data, output, store
):
    input_dir = sample_data / "sf0.01"
    schemas = {endpoint: get_record_schema(endpoint) for endpoint in TABLE_BY_ENDPOINT}
    drift_counts = Counter()
    observed_paths = defaultdict(dict)
    skipped_counts = Counter()
    for row in pq.read_table(input_dir / "record_responses.parquet").to_pylist():
        endpoint, day = row["endpoint"], row["fetched_at"].date()
        if not (records := extract_records(row)):
            skipped_counts[endpoint] += 1
            continue
        findings = {
            pair for record in records for pair in walk(record, schemas[endpoint], "")
        }
        drift_counts.update(
            (endpoint, day, path, finding)
            for path, finding in findings
            if finding != "fits"
        )
        observed_paths[endpoint].setdefault(day, set()).update(
            path for path, finding in findings if finding != "unmapped"
        )
    for endpoint, paths_by_day in observed_paths.items():
        for previous_day, day in pairwise(sorted(paths_by_day)):
            drift_counts.update(
                {
                    (endpoint, day, path, "lost"): 0
                    for path in paths_by_day[previous_day] - paths_by_day[day]
                }
            )

    drift_df = fieldledger.landing_schema_drift(spark, str(input_dir), output)
    assert collect_sorted_rows(drift_df, *drift_df.columns) == sorted(
        (*key, count) for key, count in drift_counts.items()
    )
    assert {finding for *_, finding in drift_counts} == {"unmapped", "retyped", "lost"}
    assert (
        dict(store().read("responses_left_out").groupBy("endpoint").sum().collect())
        == skipped_counts
    )


def test_detects_unmapped_retyped_and_lost_fields(spark, make_input, output, store):
    def make_response_on_day(endpoint: str, day: int, value: object) -> dict:
        return make_response(
            endpoint,
            {"value": value},
            asked_id=1,
            search_term="nw-1",
            fetched_at=at(day * 24 * 60),
        )

    line_items = [
        {"name": "a", "colour": {"deep": 1}},
        {"colour": {"other": "x"}},
        None,
        7,
    ]
    rows = [
        make_response_on_day(
            "quote_totals",
            0,
            {
                "quote_id": 1,
                "total": "n/a",
                "tax": "1.5",
                "line_items": line_items,
                "subtotal": None,
            },
        ),
        make_response_on_day("quote_totals", 1, []),
        make_response_on_day(
            "quote_totals",
            3,
            {"Total": 1, "line_items": {"name": 1}, "line_items[].name": "x"},
        ),
        make_response_on_day("job_card", 0, {"job": {"id": 1, "description": 2}}),
        make_response_on_day(
            "job_document",
            0,
            {"jobCard": {"job": {"site_address": "Hill", "site_address_text": "Hill"}}},
        ),
        make_response_on_day(
            "job_search", 0, {"job": [{"weight": 1.5}, {"weight": True}]}
        ),
    ]
    drift_df = fieldledger.landing_schema_drift(
        spark, make_input(record_responses=rows), output
    )
    assert [
        (day.day, *rest)
        for _, day, *rest in collect_sorted_rows(drift_df, *drift_df.columns)
    ] == [
        (1, "job.id", "unmapped", 1),
        (1, "jobCard.job.site_address_text", "unmapped", 1),
        (1, "weight", "retyped", 1),
        (1, "line_items[]", "retyped", 1),
        (1, "line_items[].colour", "unmapped", 1),
        (1, "quote_id", "unmapped", 1),
        (1, "total", "retyped", 1),
        (4, "Total", "unmapped", 1),
        (4, "line_items", "retyped", 1),
        (4, "line_items[]", "lost", 0),
        (4, "line_items[].name", "lost", 0),
        (4, "line_items[].name", "unmapped", 1),
        (4, "tax", "lost", 0),
        (4, "total", "lost", 0),
    ]
    inferred_types = dict(
        collect_sorted_rows(store().read("drifted_types"), "path", "inferred_type")
    )
    assert (
        inferred_types["line_items[].colour"] == "OBJECT<deep: BIGINT, other: STRING>"
    )
    assert collect_sorted_rows(
        store().read("responses_left_out"), "endpoint", "reason"
    ) == [("quote_totals", "empty")]
    assert fieldledger.landing_schema_drift(spark, make_input()).collect() == []
