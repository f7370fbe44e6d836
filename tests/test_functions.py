"""Unit tests for column functions, using hand-computed expected values."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldledger.functions import (
    addresses,
    contacts,
    invoice_fields,
    job_numbers,
    json_search,
    json_values,
    times,
)
from fieldledger.functions.values import (
    first_nonzero,
    first_positive,
    first_non_empty,
    alias_columns,
    sum_amounts,
)
from fieldledger.sources.responses import parse_json_responses
from fieldledger.sources.schemas import CONTACT_FIELDS, INVOICE_FIELDS, struct_ddl
from fieldledger.sources.tables import create_literal_df
from tests.building import make_contact


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column `x` for each input value."""

    def evaluate_expression(expression, inputs, input_type="string"):
        df = create_literal_df(
            spark, {"x": input_type}, [{"x": value} for value in inputs]
        )
        if isinstance(expression, dict):
            return [
                tuple(row.values())
                for row in df.select(*alias_columns(expression)).toArrow().to_pylist()
            ]
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_timestamp_supported_formats(evaluate):
    cases = {
        "2025-06-30T21:08:05Z": utc(2025, 6, 30, 21, 8, 5),
        "2025-07-01T09:08:05.5+12:00": utc(2025, 6, 30, 21, 8, 5, 500_000),
        "2025-07-01 09:08:05": utc(2025, 6, 30, 21, 8, 5),
        "2025-01-01 13:00:00": utc(2025, 1, 1),
        "2025-06-30": utc(2025, 6, 30),
    }
    assert evaluate(times.parse_timestamp("x"), cases) == list(cases.values())


def test_parse_timestamp_uses_offset_before_dst_transition(evaluate):
    ambiguous, nonexistent = evaluate(
        times.parse_timestamp("x"), ["2025-04-06 02:30:00", "2024-09-29 02:30:00"]
    )
    assert (ambiguous, nonexistent) == (
        utc(2025, 4, 5, 13, 30),
        utc(2024, 9, 28, 14, 30),
    )


def test_parse_timestamp_returns_null_for_invalid_input(evaluate):
    inputs = [
        None,
        "",
        "2025-02-30",
        "2025-6-3",
        " 2025-06-30",
        "2025-06-30\n",
        "2025-06-30T21:08:05",
        "now",
    ]
    assert (
        evaluate(
            times.parse_timestamp("x"),
            [*inputs, "2025-06-30T24:00:00Z", "0000-00-00 00:00:00"],
        )
        == [None] * 10
    )


def test_parse_utc_date_applies_default_only_to_null_or_empty_input(evaluate):
    inputs = ["2025-07-01 09:00:00", "1969-12-31T23:59:59.5Z", "", None, "TBC"]
    default = date(2030, 1, 1)
    expected = [date(2025, 6, 30), date(1969, 12, 31), default, default, None]
    assert evaluate(times.parse_utc_date_or_default("x", default), inputs) == expected


def test_coalesce_helpers_skip_missing_values(evaluate):
    assert evaluate(first_non_empty("x", default="d"), [None, "", " ", "0"]) == [
        "d",
        "d",
        " ",
        "0",
    ]
    expressions = {
        "nonzero": first_nonzero("x", F.lit(9)),
        "positive": first_positive("x", F.lit(9)),
    }
    assert evaluate(expressions, [None, 0, -1, 2], "int") == [
        (9, 9),
        (9, 9),
        (-1, 9),
        (2, 2),
    ]


def test_sum_amounts_is_exact_beyond_input_precision(evaluate):
    max_amount = "9999999999999999.99"
    sums = evaluate(
        sum_amounts("x"),
        [[max_amount, None, max_amount], [None], [], None],
        "array<decimal(18,2)>",
    )
    assert sums == [2 * Decimal(max_amount), None, None, None]


def test_job_number_conversions(evaluate):
    expressions = {
        "bare": job_numbers.strip_prefix("x"),
        "term": job_numbers.search_term("x"),
        "value": job_numbers.job_number_sort_key("x"),
    }
    assert evaluate(expressions, ["NW-0012", "nw-12", "12", "NW-NW-1"]) == [
        ("0012", "nw-0012", 12),
        ("nw-12", "nw-12", 0),
        ("12", "nw-12", 12),
        ("NW-1", "nw-nw-1", 0),
    ]


def test_extracts_locality_from_address_string(evaluate):
    inputs = ["1 A St ,  Hill Bay , Port Town 0001, NZ", "1 A St, Hill", "1 A St", None]
    assert evaluate(addresses.parse_locality("x"), inputs) == [
        ("Hill Bay", "Port"),
        ("", ""),
        ("", ""),
        ("", ""),
    ]
    assert evaluate(addresses.infer_locality("x"), inputs)[1:3] == [
        ("Hill", "Hill"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("rule", "role", "expected"),
    [
        (contacts.JOB_RULE, "site", (" Ana", "b@example.org", "2, 3")),
        (contacts.JOB_RULE, "main", (" Ana", "b@example.org", "1, 2, 3")),
        (contacts.BUNDLE_RULE, "site", (" Ana", "b@example.org", "1, 2, 3")),
        (contacts.BACKFILL_RULE, "site", (" Ana", "a@example.org", "1, 2, 3")),
        (contacts.MASTER_RULE, "site", ("Ana", "", "2")),
        (contacts.MASTER_RULE, "billing", ("Ana", "", "1")),
    ],
)
def test_flatten_contact_rules(evaluate, rule, role, expected):
    emails = [
        ("email", value) for value in ("", "a@example.org", "b@example.org", None)
    ]
    phones = [
        ("phone_mob", "1"),
        ("phone", "2"),
        ("phone", None),
        ("fax", "4"),
        ("phone", "3"),
    ]
    contact = make_contact(*emails, *phones, first_name=" Ana", last_name="")
    assert evaluate(
        contacts.flatten_contact(role, "x", rule),
        [contact, None],
        struct_ddl(CONTACT_FIELDS),
    ) == [expected, ("", "", "")]


def test_format_invoice_note(evaluate):
    items = [
        {"description": "Labour", "quantity": 0.25, "unit_price": 120},
        {"quantity": 10, "unit_price": -7.5},
        None,
    ]
    invoices = [
        {"description": "Gate", "line_items": items},
        {"description": "Gate"},
        {"line_items": []},
    ]
    assert evaluate(
        invoice_fields.format_invoice_note("x"), invoices, struct_ddl(INVOICE_FIELDS)
    ) == [
        "Gate\n\nLabour: 0.25 × $120\nItem: 10 × $-7.5\nItem: 1 × $0",
        "Gate",
        None,
    ]


def test_response_body_must_be_a_single_complete_json_value(spark):
    # The malformed bodies are synthetic test data.
    bodies = [
        ' {"a":1}\n',
        '{"a":1,"a":2}',
        '{"a":1} x',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":"',
        "{'a':1}",
        "",
        None,
    ]
    responses_df = create_literal_df(
        spark, {"body": "string"}, [{"body": body} for body in bodies]
    )
    documents_df = parse_json_responses(
        responses_df.withColumn("endpoint", F.lit("any")), "any"
    ).select(F.to_json("document"))
    assert [row[0] for row in documents_df.collect()] == [
        '{"a":1}',
        '{"a":2}',
        *[None] * 7,
    ]


def test_json_integers_are_not_coerced(evaluate):
    values = ["7", "-7", "7.0", '"7"', "true", "null", str(2**63)]
    assert evaluate(json_values.as_json_integer(F.parse_json("x")), values) == [
        7,
        -7,
        *[None] * 5,
    ]
    body = '{"ids":[' + ",".join(values) + "]}"
    assert evaluate(json_search.extract_integers_by_key("x", "ids"), [body]) == [
        [7, -7]
    ]


def test_json_search_handles_deep_nesting_and_ignores_false_matches(evaluate):
    nested_json = '{"a":[' * 1500 + '{"ids":[1,{"ids":[2]}]}' + "]}" * 1500
    false_matches = json.dumps({"note": '"ids":[3]', "other_ids": [4], "ids": {"0": 5}})
    actual = evaluate(
        F.sort_array(json_search.extract_integers_by_key("x", "ids")),
        [nested_json, false_matches, '{"ids":[1', "NaN", None],
    )
    assert actual == [[1, 2], [], None, None, None]


def test_unpaired_surrogate_does_not_fail_the_batch(evaluate):
    labels = evaluate(
        json_search.extract_labels_by_keys("x", ["name"]), ['{"name":"a\\ud83d"}']
    )
    assert labels == [[{"field": "name", "label": "a?"}]]
