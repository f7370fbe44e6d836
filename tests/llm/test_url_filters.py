import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldledger.llm.url_filters import ACTIONS, filter_captures, filter_crawl
from fieldledger.operators import lookup
from tests.building import at, collect_sorted_rows

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"
CHANGES_SCHEMA = (
    "pattern string, action string, effective_at timestamp, category string"
)


def find_effective_rule(
    host: str, path: str, fetched_at: datetime, changes: list[tuple]
) -> tuple:
    """Replay the change log up to `fetched_at` and return the most specific matching (pattern, action, valid_from)."""
    latest_rules = {}
    for pattern, action, effective_at, _ in sorted(
        changes, key=lambda c: (c[2], ACTIONS.index(c[1]))
    ):
        if effective_at <= fetched_at:
            latest_rules[pattern] = (pattern, action, effective_at)
    matches = [
        (domain.count("."), len(prefix), rule)
        for pattern, rule in latest_rules.items()
        for domain, slash, prefix in [pattern.partition("/")]
        if rule[1] != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"{slash}{prefix}/")
    ]
    return max(matches)[2] if matches else (None, None, None)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_filter_matches_change_log_replay(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r"]
    patterns = ["a.test"] * 20 + ["x.a.test", "a.test/p", "x.a.test/p/q", "b.test/p"]
    minute_offsets = [*range(100), *range(900, 1000)]
    changes = [
        (rng.choice(patterns), rng.choice(ACTIONS), at(rng.choice(minute_offsets)), "c")
        for _ in range(250)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), at(rng.randrange(-50, 1100)))
        for _ in range(800)
    ]
    captures = [
        (page_id, f"https://{host}{path}?q=/p", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(fetches)
    ]

    result_df = filter_captures(
        spark.createDataFrame(captures, CAPTURES_SCHEMA),
        spark.createDataFrame(changes, CHANGES_SCHEMA),
    )
    assert collect_sorted_rows(
        result_df, "page_id", "pattern", "action", "valid_from"
    ) == [
        (page_id, *find_effective_rule(*fetch, changes))
        for page_id, fetch in enumerate(fetches)
    ]
    assert result_df.filter(
        F.col("blocked") != F.equal_null("action", F.lit("block"))
    ).isEmpty()


def test_handles_validity_boundaries_url_variants_and_invalid_rows(
    spark, tmp_path, output
):
    changes = [
        ("HTTP://Bad.Test./", "block", at(0), "spam"),
        ("bad.test", "allow", at(0), None),
        ("bad.test", "remove", at(10), None),
        ("[::1]/admin", "block", at(0), None),
        *[
            (None, "block", at(0), None),
            ("", "block", at(0), None),
            ("ok.test", "block", None, None),
        ],
        *[("ok.test", None, at(0), None), ("ok.test", "frown", at(0), None)],
    ]
    expected_blocked = {
        ("http://bad.test", at(-1)): False,
        ("http://bad.test", at(0)): True,
        ("http://bad.test", at(10)): False,
        (" ftp://user:x@WWW.bad.test:8080#top", at(5)): True,
        ("http://bad.test@ok.test/bad.test", at(5)): False,
        ("http://[::1]:80//admin/x", at(5)): True,
        ("//" + "a." * 20_000 + "bad.test" + "/b" * 20_000, at(5)): True,
        ("http://bad.test", None): False,
        (None, at(5)): False,
        ("", at(5)): False,
    }
    captures = [
        (page_id or None, *capture) for page_id, capture in enumerate(expected_blocked)
    ] * 2
    conflicting_columns = {"pattern": F.lit(1), "blocked": F.lit("x")}
    spark.createDataFrame(captures, CAPTURES_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{tmp_path}/captures.parquet")
    spark.createDataFrame(changes * 2, CHANGES_SCHEMA).write.parquet(
        f"{tmp_path}/url_list_changes.parquet"
    )

    filter_crawl(spark, str(tmp_path), output)
    result_df = spark.read.parquet(f"{output}/url_verdicts.parquet")
    verdicts = collect_sorted_rows(result_df, "url", "fetched_at", "blocked")
    assert (
        len(verdicts) == len(expected_blocked)
        and {(url, fetched_at): blocked for url, fetched_at, blocked in verdicts}
        == expected_blocked
    )
    matched_rules = collect_sorted_rows(
        result_df.filter(F.col("page_id") == 1), "category", "valid_from", "valid_to"
    )
    assert matched_rules == [("spam", at(0), at(10))]


def test_handles_empty_inputs(spark):
    captures_df = spark.createDataFrame([(1, "http://a.test", at(0))], CAPTURES_SCHEMA)
    changes_df = spark.createDataFrame(
        [("a.test", "block", at(0), None)], CHANGES_SCHEMA
    )
    assert collect_sorted_rows(
        filter_captures(captures_df, changes_df.limit(0)), "page_id", "blocked"
    ) == [(1, False)]
    assert filter_captures(captures_df.limit(0), changes_df).collect() == []
