"""Tests that rows serialized as API JSON responses round-trip through the landing jobs unchanged."""

import json
from decimal import Decimal

import fieldledger
from fieldledger.sources.raw import TABLE_BY_ENDPOINT
from fieldledger.sources.schemas import INVOICE_JSON_NAMES
from fieldledger.sources.tables import read_table
from fieldledger.streaming.landing import MAX_ITEMS_PER_RESPONSE
from tests.awkward import generate_edge_case_tables
from tests.building import at, make_response, collect_sorted_rows
from tests.comparing import assert_matches_sql, assert_same_rows


def to_json_field_names(value: object) -> object:
    if isinstance(value, dict):
        return {
            INVOICE_JSON_NAMES.get(name, name): to_json_field_names(item)
            for name, item in value.items()
        }
    return (
        [to_json_field_names(item) for item in value]
        if isinstance(value, list)
        else value
    )


def build_detail_response(row: dict) -> dict:
    value = to_json_field_names(row["payload"])
    if value:
        value["siteContact"], value["jobCard"] = value.pop("site_contact"), (
            card := value.pop("job_card")
        )
        if card:
            card["jobContactId"] = card.pop("job_contact_id")
            if job := card["job"]:
                address_text = job.pop("site_address_text")
                job["site_address"] = job["site_address"] or address_text
    return {"result": row["api_result"], "value": value}


def build_card_response(row: dict) -> dict:
    job = {
        "id": row["job_id"],
        "internal_id": row["internal_id"],
        "description": row["description"],
    }
    quote = {"id": row["quote_id"], "published_at": row["quote_published_at"]}
    return {
        "value": {
            "job": job,
            "customer": row["customer"],
            "site": row["site"],
            "quote": quote,
        }
    }


# Maps each table to (endpoint, request key column, function that builds the response body from a row).
API_RESPONSE_SPECS = {
    "job_feed": (
        "active_jobs",
        None,
        lambda row: {"value": [row | {"id": row["job_id"]}]},
    ),
    "job_details": ("job_document", "job_id", build_detail_response),
    "invoice_feed": (
        "invoice",
        "row_id",
        lambda row: {"invoice": to_json_field_names(row)},
    ),
    "works_orders": (
        "works_order",
        "works_order_id",
        lambda row: to_json_field_names(row) | {"id": row["works_order_id"]},
    ),
    "job_cards": ("job_card", "job_id", build_card_response),
    "quote_totals": (
        "quote_totals",
        "quote_id",
        lambda row: {"value": row | {"id": row["quote_id"]}},
    ),
    "job_search_hits": (
        "job_search",
        "search_term",
        lambda row: {"result": "success", "value": {"job": [row]}},
    ),
}


def test_rows_round_trip_and_each_file_is_ingested_once(spark, make_input, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    for row in tables["job_details"]:
        # The API returns an address as either an object or a string, never both.
        if (job := ((row["payload"] or {}).get("job_card") or {}).get("job")) and job[
            "site_address"
        ]:
            job["site_address_text"] = None

    raw_dir = tmp_path / "raw"
    landed_dir = str(tmp_path / "landed")
    raw_dir.mkdir()
    for table_names in (list(API_RESPONSE_SPECS)[:3], list(API_RESPONSE_SPECS)[3:]):
        for name in table_names:
            endpoint, request_key, build_body = API_RESPONSE_SPECS[name]
            envelopes = [
                {
                    "row_id": row.get("row_id", 0),
                    "fetched_at": row.get("fetched_at", at(0)).isoformat(),
                }
                | {
                    "endpoint": endpoint,
                    (
                        "search_term" if request_key == "search_term" else "asked_id"
                    ): row.get(request_key),
                }
                | {"body": json.dumps(build_body(row), default=str)}
                for row in tables[name]
            ]
            (raw_dir / f"{name}.jsonl").write_text(
                "\n".join(map(json.dumps, envelopes))
            )
        counts_df = fieldledger.collect_responses(spark, landed_dir, str(raw_dir))

    assert dict(collect_sorted_rows(counts_df, "endpoint", "count")) == {
        spec[0]: len(tables[name]) for name, spec in API_RESPONSE_SPECS.items()
    }
    original_dir = make_input(**tables)
    for name in API_RESPONSE_SPECS:
        expected_df = read_table(spark, original_dir, name)
        if name in ("job_feed", "job_search_hits"):
            expected_df = expected_df.withColumn(
                "row_id", expected_df.row_id * MAX_ITEMS_PER_RESPONSE
            )
        assert_same_rows(read_table(spark, landed_dir, name), expected_df)
    assert (
        assert_matches_sql(
            fieldledger.stream_job_upsert(spark, landed_dir),
            "stream_job_upsert",
            landed_dir,
        )
        > 0
    )


def test_every_response_is_accounted_for(spark, make_input, output, store):
    def expect_outcome(outcome: str, label: str | None = None) -> list[tuple]:
        return [(0, outcome, label, None, None)]

    # The bodies are synthetic, and many are deliberately malformed or use the wrong types.
    line_items = [{"name": 7, "id": "12", "price": False, "tax": "1e3"}, None, []]
    cases = [
        ("quote_totals", 1, {"value": {"total": 1}}, expect_outcome("superseded")),
        (
            "quote_totals",
            1,
            {"value": {"total": "2.005", "line_items": line_items}},
            [(0, "landed", "7", "2.01", 3)],
        ),
        (
            "quote_totals",
            1,
            {"result": "partial", "value": {}},
            expect_outcome("failed"),
        ),
        ("job_card", 2, {"value": []}, expect_outcome("empty")),
        ("job_card", None, {"value": {}}, expect_outcome("keyless")),
        (
            "job_card",
            3,
            {"value": {"quote": {"published_at": " x"}}},
            expect_outcome("landed", " x"),
        ),
        ("works_order", 4, {"value": None, "total": 1}, expect_outcome("empty")),
        (
            "works_order",
            4,
            {"customer": {"name": True}, "total": "n/a", "invoices": {}},
            expect_outcome("landed"),
        ),
        (
            "invoice",
            5,
            {"invoice": {"number": "A", "total": -0.125, "items": []}},
            [(0, "landed", "A", "-0.13", 0)],
        ),
        ("invoice", 5, "[1]", expect_outcome("unreadable")),
        ("invoice", 5, None, expect_outcome("unreadable")),
        ("job_document", 6, {"result": "error"}, expect_outcome("landed")),
        (
            "job_document",
            6,
            {"value": {"jobCard": {"job": {"site_address": "Hill"}}}},
            expect_outcome("landed", "Hill"),
        ),
        ("job_search", None, {"value": {"job": [None, 3]}}, expect_outcome("empty")),
        (
            "job_search",
            None,
            {"value": {"job": [None, {"job_id": 9}, "x", {"job_id": "8"}]}},
            [(1, "landed", "9", None, None), (3, "landed", "8", None, None)],
        ),
        ("unknown", 7, {}, []),
    ]
    responses = [
        make_response(endpoint, body, asked_id=request_id, search_term="nw-1")
        for endpoint, request_id, body, _ in cases
    ]
    input_dir = make_input(record_responses=responses)
    for _ in range(2):
        result_df = fieldledger.land_responses(spark, input_dir, output)
    assert collect_sorted_rows(
        result_df, "row_id", "position", "outcome", "label", "total", "item_count"
    ) == [
        (row_id, position, outcome, label, total and Decimal(total), item_count)
        for row_id, (*_, expected) in enumerate(cases, 1)
        for position, outcome, label, total, item_count in expected
    ]

    (quote,) = store().read("landed/quote_totals").collect()
    assert quote.quote_id == 1 and quote.line_items == [
        (12, "7", None, None, None),
        None,
        None,
    ]
    assert collect_sorted_rows(
        store().read("landed/job_search_hits"), "row_id", "job_id"
    ) == [(1, "9"), (2, "8")]
    assert collect_sorted_rows(
        store().read("landed/job_details"), "job_id", "api_result"
    ) == [(6, "error"), (6, None)]
    assert collect_sorted_rows(store().read("landed/quarantine"), "reason", "body") == [
        ("failed", responses[2]["body"]),
        ("keyless", responses[4]["body"]),
        ("unreadable", "[1]"),
        ("unreadable", None),
    ]
    assert {
        "table_name": "job_cards",
        "outcome": "empty",
        "count": 1,
    } in store().progress("land-responses")["counts"]
    for table in TABLE_BY_ENDPOINT.values():
        assert (
            store().read(f"landed/{table}").dtypes
            == read_table(spark, input_dir, table).dtypes
        )
