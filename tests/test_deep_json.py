"""Test that deeply nested and very large JSON is parsed in full. Documents are synthetic, some deliberately malformed."""

import json
from decimal import Decimal
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import fieldledger
from fieldledger.functions.json_text import load_strict_json
from tests.building import board, make_document, make_response, collect_sorted_rows

JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"a"',
    '"a":',
    '"b\\n":',
    "1",
    "-2.5e1",
    "null",
    "true",
    " ",
    "x",
]


@settings(max_examples=5000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=9).map("".join)
    | st.from_regex(r'\A\{"a":\[[][{},1 ]{0,7}\]\}\Z')
)
def test_fallback_parser_matches_stdlib_json(text):
    def raise_recursion_error(*_: object) -> None:
        raise RecursionError

    try:
        expected = json.loads(text)
    except ValueError:
        expected = ValueError
    with mock.patch("json.scanner.make_scanner", lambda _: raise_recursion_error):
        try:
            assert load_strict_json(text) == expected
        except ValueError:
            assert expected is ValueError


@pytest.mark.parametrize(
    "field",
    [
        f'"n":{"7" * 1001}',
        f'"n":-{"7" * 4301}',
        f'"n":0.{"7" * 5000}e999',
        f'"{"k" * 50_001}":1',
        "long text",
    ],
    ids=["long integer", "longer integer", "long fraction", "long key", "long text"],
)
def test_parses_board_with_very_long_field(spark, make_input, field):
    field = f'"note":"{"x" * 20_000_001}"' if field == "long text" else field
    latest_response = make_response(
        "status_board", board(job_ids=[1])["body"][:-1] + f",{field}}}"
    )
    input_dir = make_input(api_responses=[board(job_ids=[2, 3]), latest_response])
    assert collect_sorted_rows(
        fieldledger.export_board_job_ids(spark, input_dir), "job_id"
    ) == [1, 2, 3]
    assert collect_sorted_rows(
        fieldledger.board_section_counts(spark, input_dir), "section", "id_count"
    ) == [("pending", 1)]


def test_lands_long_strings_and_integers_without_truncation(spark, make_input):
    names = ["x" * 20_000_001, 12345678901234567890, -(10**60), 55.0]
    quotes = [
        {"value": {"total": 1.005, "line_items": [{"name": name}]}} for name in names
    ]
    responses = [
        make_response("quote_totals", quote, asked_id=index)
        for index, quote in enumerate(quotes)
    ]
    landed_df = fieldledger.land_responses(
        spark, make_input(record_responses=responses)
    )
    expected = [
        (row_id, "landed", Decimal("1.01"), str(name))
        for row_id, name in enumerate(names[:3], 1)
    ]
    assert collect_sorted_rows(landed_df, "row_id", "outcome", "total", "label") == [
        *expected,
        (4, "landed", Decimal("1.01"), None),
    ]


@pytest.mark.parametrize("depth", [1100, 20_000])
def test_parses_deeply_nested_board(spark, make_input, depth):
    nested_json = '{"next":[' * depth + '{"job_ids":[9]}' + "]}" * depth
    body = board(job_ids=[1])["body"][:-1] + f',"archive":{nested_json}}}'
    responses = [
        board(job_ids=[2, 3]),
        make_response("status_board", body),
        make_response("status_board", body[:-1]),
    ]
    input_dir = make_input(
        api_responses=responses, job_details=[make_document(1, internal_id="NW-1")]
    )

    job_ids_df = fieldledger.export_board_job_ids(spark, input_dir)
    assert collect_sorted_rows(job_ids_df, "job_id", "mentions") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (9, 1),
    ]
    assert collect_sorted_rows(
        fieldledger.board_section_counts(spark, input_dir), "section", "id_count"
    ) == [("pending", 1)]
    assert (1, "created") in collect_sorted_rows(
        fieldledger.sync_board_jobs(spark, input_dir), "job_id", "outcome"
    )
