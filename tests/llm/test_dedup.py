import hashlib
import random
import time
from collections import Counter

import pytest

from fieldledger.llm import dedup
from fieldledger.operators import lookup
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows, query_duckdb


@pytest.mark.parametrize(
    ("keep", "fan_in", "partitions"), [("smallest", 2, 11), ("largest", 8, 1)]
)
def test_finds_exact_duplicates_across_partitions(
    documents, prose, keep, fan_in, partitions
):
    long_text = prose(100_000)
    texts = ["hot"] * 200 + [
        None,
        "",
        "Hot",
        "hot ",
        "é",
        "é",
        long_text,
        long_text,
        f"{long_text}.",
    ]
    texts += [str(number % 30) for number in range(100)]
    result = dedup.exact_duplicates(
        documents(texts, partitions, run=["x"] * len(texts)), keep, fan_in
    )

    expected = []
    for doc_id, text in enumerate(texts):
        group = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        keep_id = min(group) if keep == "smallest" else max(group)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert collect_sorted_rows(result, *result.columns) == expected


def test_handles_duplicate_rows_and_null_ids(documents):
    result = dedup.exact_duplicates(
        documents([(5, "a"), (5, "a"), (None, "a"), (None, "b")])
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (5, 5, 3, True),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]


def test_merge_runs_one_aggregation_per_level(documents):
    result = dedup.exact_duplicates(
        documents([str(number) for number in range(90)], 9), fan_in=3
    )
    assert (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("functions=[min(winner")
        == 2
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_detects_boilerplate_per_site(documents, prose, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    long_line = prose(50_000)
    pages = [
        ("a", "Menu\none\n\nHalf", "one\n\nHalf"),
        ("a", "two\n Menu\t\r\nMenu\nHalf", "two\nHalf"),
        ("a", f"{long_line}\n\nMenu", f"{long_line}\n"),
        ("a", "Menu", ""),
        ("a", None, None),
        ("b", "Menu\nthree\nthree\nthree", "Menu\nthree\nthree\nthree"),
        *[("b", "mirrored", "mirrored")] * 5,
        ("b", "", ""),
        (None, "x\nFoot", "x"),
        ("", "y\nFoot", "y"),
    ]
    sites, texts, cleaned = zip(*pages, strict=True)
    docs = documents(
        list(texts), source=sites, row=sites, site=texts, lines_dropped=sites
    )
    result = dedup.drop_boilerplate_lines(docs, max_ratio=0.5, min_pages=2)
    assert result.columns == docs.columns
    expected = zip(range(len(pages)), cleaned, sites, texts, strict=True)
    assert collect_sorted_rows(result, "doc_id", "text", "row", "site") == list(
        expected
    )
    assert [
        dropped for _, dropped in collect_sorted_rows(result, "doc_id", "lines_dropped")
    ] == [1, 2, 1, 1] + [0] * 8 + [1, 1]


def test_keeps_line_below_min_pages(documents):
    docs = documents(
        [(None, "a\nMenu"), (1, "b\nMenu"), (1, "b\nMenu"), (2, "c"), (3, "d")],
        source=["s"] * 5,
    )
    assert collect_sorted_rows(
        dedup.drop_boilerplate_lines(docs, min_pages=3), "lines_dropped"
    ) == [0, 0, 0, 0, 0]
    assert collect_sorted_rows(
        dedup.drop_boilerplate_lines(docs, min_pages=2), "text"
    ) == ["a", "b", "b", "c", "d"]


def test_drops_line_on_most_pages_of_small_site(documents, tmp_path):
    pages = [
        *[("four", f"{n}\nFoot", f"{n}") for n in range(4)],
        *[("three", f"{n}\nFoot", f"{n}") for n in range(2)],
        ("three", "bare", "bare"),
        *[("half", text, text) for text in ("a\nFoot", "b\nFoot", "c", "d")],
        *[("one", "a\nFoot", "a\nFoot")] * 2,
    ]
    sites, texts, cleaned = zip(*pages, strict=True)
    docs = documents(list(texts), source=sites)
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    result = dedup.remove_site_boilerplate(docs.sparkSession, str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(cleaned))
    assert_same_rows(result, query_duckdb(tmp_path, dedup.WITHOUT_BOILERPLATE_SQL))


@pytest.mark.parametrize("others", [0, 95])
def test_keeps_article_and_drops_footer_in_near_duplicates(
    documents, prose, tmp_path, others
):
    article = [prose(40) for _ in range(30)]
    footer = ["All rights reserved"] * bool(others)
    edited_indices = range(9 if others else 2)
    near_duplicates = [
        [*article[:n], f"{article[n]} edited", *article[n + 1 :], f"views: {n}"]
        for n in edited_indices
    ]
    bodies = [*near_duplicates, *([prose(30)] for _ in range(others))]
    docs = documents(
        ["\n".join(body + footer) for body in bodies], source=["site"] * len(bodies)
    )
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    result = dedup.remove_site_boilerplate(docs.sparkSession, str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(map("\n".join, bodies))
    )
    assert_same_rows(result, query_duckdb(tmp_path, dedup.WITHOUT_BOILERPLATE_SQL))


def test_boilerplate_removal_matches_naive_implementation(documents, prose):
    rng = random.Random(5)
    sites = [f"site {min(n % 7, 3)}" for n in range(400)]
    template_lines = [f"frame {n}" for n in range(60)]
    pages = [
        [prose(30), *rng.choices(template_lines, [1 / (n + 1) for n in range(60)], k=4)]
        for _ in sites
    ]
    page_counts = Counter(
        (site, line)
        for site, page in zip(sites, pages, strict=True)
        for line in set(page)
    )

    def should_keep(site: str, line: str) -> bool:
        return (
            page_counts[site, line] < 5
            or page_counts[site, line] / sites.count(site) <= 0.05
        )

    expected = [
        "\n".join(line for line in page if should_keep(site, line))
        for site, page in zip(sites, pages, strict=True)
    ]
    result = dedup.drop_boilerplate_lines(
        documents(list(map("\n".join, pages)), source=sites), max_ratio=0.05
    )
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_boilerplate_removal_scales_linearly_with_line_count(documents):
    unique_lines = [
        [f"line {n} of page {page}" for n in range(100_000)] for page in range(2)
    ]
    texts = [
        "\n".join(f"{line}\nshared {n}" for n, line in enumerate(lines))
        for lines in unique_lines
    ]
    start = time.monotonic()
    result = collect_sorted_rows(
        dedup.drop_boilerplate_lines(documents(texts, source=["site"] * 2)),
        "doc_id",
        "text",
    )
    assert (
        result == list(enumerate(map("\n".join, unique_lines)))
        and time.monotonic() - start < 120
    )


def test_handles_empty_input(documents):
    assert dedup.exact_duplicates(documents([])).collect() == []
    assert dedup.drop_boilerplate_lines(documents([], source=[])).collect() == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (dedup.find_exact_duplicates, "EXACT_DUPLICATES_SQL"),
        (dedup.remove_site_boilerplate, "WITHOUT_BOILERPLATE_SQL"),
    ],
)
def test_jobs_match_reference_sql(spark, sample_data, job, sql):
    folder = sample_data / "sf0.01"
    assert_same_rows(job(spark, str(folder)), query_duckdb(folder, getattr(dedup, sql)))
