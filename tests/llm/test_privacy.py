"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest

from fieldledger.llm.privacy import (
    report_personal_data,
    find_disclosing_terms,
    sanitise,
)
from fieldledger.operators import lookup
from tests.building import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
    if kind == "card":
        return (
            13 <= len(digits) <= 19
            and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
            == 0
        )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def assert_report_matches_reference(report: list, texts: dict[int, str | None]) -> None:
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        expected = find_reference_spans(texts[row.doc_id])
        actual = row.spans.split(",") if row.spans else []
        assert (
            actual[: len(expected)] == expected
            and len(actual) == len(expected) + row.n_term
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ]


def test_entities_match_reference_patterns(spark, documents, tmp_path):
    fragments = "a@b.c _d @ x.y . - + ( ) 1 25 256 007 1.2.3.4 4111111111111111 +6421555010 é 🙂 ٣".split() + [
        " ",
        "\n",
    ]
    rng = random.Random(5)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)),
    ]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_report_matches_reference(
        report_personal_data(spark, str(tmp_path)).collect(), dict(enumerate(texts))
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_disclosing_terms_are_generalised_or_removed_and_clean_texts_are_unchanged(
    documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    clean_texts = [
        f"please write to or call the marketing team {word}"
        for word in ("a", "b", "c", "soon") * 5
    ]
    expected_by_text = {
        "🙂 please write to Marzipan Qwyx: mq@the.team soon": "🙂 please write to mar* [REMOVED]: [EMAIL] soon",
        "QWYX or mq@the.team or the team to write to marzipan": "[REMOVED] or [EMAIL] or the team to write to marzipan",
        "﻿call +4222222222222 ﻿soon": "﻿call [PHONE] ﻿soon",
    }
    actual = (
        sanitise(documents([*expected_by_text, *clean_texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual[3:]] == clean_texts and not any(
        row.spans for row in actual[3:]
    )
    assert [row.text for row in actual[:3]] == [
        text.replace("marzipan", "mar*") for text in expected_by_text.values()
    ]
    assert [tuple(span)[:3] for span in actual[0].spans] == [
        ("term", 18, 26),
        ("term", 27, 31),
        ("email", 33, 44),
    ]
    assert [span.kind for span in actual[2].spans] == ["phone", "card"]


def test_disclosure_is_mutual_information_over_information_content(documents):
    texts = [
        "nurse 10.0.0.1",
        "nurse 10.0.0.1",
        "ward 10.0.0.1",
        "nurse",
        *["ward"] * 12,
    ]
    actual = dict(
        collect_sorted_rows(
            find_disclosing_terms(documents(texts), max_disclosure=-9),
            "term",
            "disclosure",
        )
    )
    assert actual["nurse"] == pytest.approx(
        math.log((2 / 3) / (3 / 16)) / math.log(16 / 3)
    )
    assert actual["ward"] < 0 and actual["10"] == pytest.approx(1)
    assert collect_sorted_rows(
        find_disclosing_terms(documents(texts), max_disclosure=-9, min_texts=2), "term"
    ) == ["0", "1", "10"]


def test_distant_term_is_masked_when_it_cooccurs_with_an_entity_in_two_distinct_texts(
    documents,
):
    body = "please write to us or call the team soon"
    expected_by_text = {
        f"Qwyx oneoff {body} q@x.org": f"[REMOVED] oneoff {body} [EMAIL]",
        f"q@x.org {body} {body} Qwyx": f"[EMAIL] {body} {body} [REMOVED]",
    }
    duplicate_texts = [f"Vlorp {body} 10.0.0.1"] * 2
    actual = (
        sanitise(documents([*expected_by_text, *duplicate_texts, *[body] * 40]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        *expected_by_text.values(),
        *[f"Vlorp {body} [IP]"] * 2,
        *[body] * 40,
    ]


def test_entity_context_window_extends_past_other_matches(documents):
    texts = ["Qwyx, born 1984, card 4111111111111111", *["born 1984 card"] * 40]
    assert (
        sanitise(documents(texts)).orderBy("doc_id").first().text
        == "[REMOVED], born 1984, card [CARD]"
    )


def test_names_with_two_entities_or_an_unrelated_mention_are_masked_except_in_clean_texts(
    documents,
):
    expected_by_text = {
        "ask Qwyx at q@x.org": "ask [REMOVED] at [EMAIL]",
        "ask Qwyx at +64 21 555 010": "ask [REMOVED] at [PHONE]",
        "ask Vlorp at v@x.org": "ask [REMOVED] at [EMAIL]",
        "ask Zhurn at z@x.org": "ask [REMOVED] at [EMAIL]",
        "ask Zhurn at 10.0.0.1": "ask [REMOVED] at [IP]",
    }
    clean_texts = ["ask Vlorp at home", "ask Zhurn at home", *["ask at home"] * 1000]
    actual = (
        sanitise(documents([*expected_by_text, *clean_texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*expected_by_text.values(), *clean_texts]
    assert not any(row.spans for row in actual[len(expected_by_text) :])


def test_disclosure_scores_match_brute_force(documents):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=3)) for _ in range(150)] + [
        f"10.0.0.{n}" for n in range(12)
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(25))) for _ in range(50)]
    texts += [
        *texts[:10],
        "abc 1.1.1.1 2.2.2.2 " + "z " * 9 + "far",
        "far " + "z " * 9 + "2.2.2.2 z 1.1.1.1",
    ]
    ip_pattern = re.compile(REFERENCE_PATTERNS["ip"])
    extract_terms = re.compile("[a-z]+|[0-9]+").findall

    expected = {}
    for entity in {match[0] for text in texts for match in ip_pattern.finditer(text)}:
        entity_texts = [text for text in texts if entity in text.split()]
        context_terms = {
            term
            for text in entity_texts
            for match in ip_pattern.finditer(text)
            if match[0] == entity
            for term in extract_terms(text[: match.start()])[-5:]
            + extract_terms(entity)
            + extract_terms(text[match.end() :])[:5]
        }
        for term in extract_terms(" ".join(entity_texts)):
            cooccurrences = [
                text for text in entity_texts if term in extract_terms(text)
            ]
            if term in context_terms or len(set(cooccurrences)) > 1:
                prior = len(entity_texts) / len(texts)
                posterior = len(cooccurrences) / sum(
                    term in extract_terms(t) for t in texts
                )
                expected[term] = max(
                    expected.get(term, -9),
                    math.log(posterior / prior) / math.log(1 / prior),
                )
    actual = dict(
        collect_sorted_rows(
            find_disclosing_terms(documents(texts), max_disclosure=-9),
            "term",
            "disclosure",
        )
    )
    assert actual == pytest.approx(expected)


def test_very_long_texts_take_linear_time(documents):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    texts.append("é x@y.z " * 30_000)
    actual = sanitise(documents(texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual[:5]] == [*texts[:4], "[EMAIL]"]
    assert actual[5].text.count("[EMAIL]") == 30_000


def test_handles_edge_case_rows_and_column_name_collisions(documents):
    rows = [
        (1, None),
        (2, ""),
        (3, "at 1.2.3.4"),
        (3, "at 1.2.3.4"),
        (None, "at zed 1.2.3.4"),
        (4, "at home"),
    ]
    extra_values = list("abccde")
    result_df = sanitise(
        documents(rows, key=extra_values, row=extra_values, Spans=extra_values)
    )
    assert result_df.columns == ["doc_id", "text", "key", "row", "spans"]
    assert collect_sorted_rows(result_df, "key", "text") == [
        ("a", None),
        ("b", ""),
        ("c", "at [IP]"),
        ("c", "at [IP]"),
        ("d", "at [REMOVED] [IP]"),
        ("e", "at home"),
    ]


def test_empty_input_returns_no_rows(documents):
    assert sanitise(documents([])).collect() == []


def test_job_on_sample_data(spark, sample_data, output):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = report_personal_data(spark, data_dir, output).collect()
    assert_report_matches_reference(report, texts)
    assert any(row.n_term for row in report)
    for row in spark.read.parquet(f"{output}/sanitised_documents.parquet").collect():
        assert not find_reference_spans(row.text) and (
            row.text != texts[row.doc_id]
        ) == bool(find_reference_spans(texts[row.doc_id]))
