"""Tests that the Bloom filter and trigram index prune most rows before a join without dropping any matches."""

import random
import re

import pytest
from pyspark.sql import functions as F

import fieldledger
from fieldledger.operators import lookup, text_search
from fieldledger.operators.bloom import apply_bloom_filter
from fieldledger.sources.documents import lookup_documents
from fieldledger.sources.tables import read_table
from tests.building import make_document, collect_sorted_rows


@pytest.mark.parametrize(
    ("most_bytes", "most_false"), [(2**26, 0.01), (2**14, 0.2), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, most_bytes, most_false
):
    df = spark.range(-200_000, 200_000).union(spark.range(1).select(F.lit(None)))
    keys_df = df.filter("id % 20 = 0").select(F.col("id").cast("int"))
    filtered_df = apply_bloom_filter(df, keys_df, "id", 20_000, most_bytes)
    assert (
        filtered_df.columns == ["id"]
        and filtered_df.filter("id % 20 = 0").count() == 20_000
    )
    assert filtered_df.count() - 20_000 <= most_false * 380_001


def test_prefilter_drops_rows_before_shuffle_above_broadcast_threshold(spark, capsys):
    df = spark.range(8_000_000)
    keys_df = spark.range(0, 8_000_000, 5)
    filtered_df = lookup.prefilter_by_ids(df, keys_df, "id", 1_600_000)
    counts = filtered_df.agg(F.count_if(F.col("id") % 5 == 0), F.count("*")).first()
    assert counts[0] == 1_600_000 and counts[1] < 1_700_000
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        "bit_or" in plan
        and "Exchange"
        not in plan[: re.search(r"Range \(0, 8000000, step=1,", plan).start()]
    )


@pytest.mark.parametrize(
    "hash_entry_bytes", [48, 2**30], ids=["exact ids", "bloom filter"]
)
def test_lookup_evaluates_expression_only_for_latest_matching_documents(
    spark, make_input, monkeypatch, hash_entry_bytes
):
    monkeypatch.setattr(lookup, "_HASH_ENTRY_BYTES", hash_entry_bytes)
    versions = [(1, "replaced"), (1, "current"), (2, "not asked for")]
    input_dir = make_input(
        job_details=[
            make_document(job_id, status_name=status) for job_id, status in versions
        ]
    )
    requests_df = spark.createDataFrame(
        [(1, "1"), (2, "NW-1"), (3, "3"), (4, None)], "record_id long, typed string"
    )
    status = F.col("job.status_name")
    value_expr = F.when(status == "current", status).otherwise(F.raise_error(status))
    result_df = lookup_documents(
        requests_df, "typed", read_table(spark, input_dir, "job_details"), value_expr
    )
    assert collect_sorted_rows(result_df, "record_id", "found") == [
        (1, "current"),
        (2, "current"),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("term_count", "terms_per_list", "broadcast_bytes"),
    [(10_000, 1000, 2**26), (400, 3, -1)],
)
def test_find_terms_matches_brute_force_search(
    spark, monkeypatch, term_count, terms_per_list, broadcast_bytes
):
    monkeypatch.setattr(text_search, "TERMS_PER_LIST", terms_per_list)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("abcé😀 .\n", k=rng.randint(0, max_length)))

    texts = [(i // 2, random_text(60)) for i in range(400)] + [
        (0, None),
        (999, random_text(5) * 10_000),
        (999, "a"),
    ]
    terms = {random_text(9) for _ in range(2 * term_count)} | {"a", "😀.", "zzz", None}
    terms_df = spark.createDataFrame([(term,) for term in terms], "term string")
    matches_df = text_search.find_terms(
        spark.createDataFrame(texts, "id long, text string"), terms_df
    )
    expected = {
        (text_id, term)
        for text_id, text in texts
        for term in terms
        if text and term and term in text
    }
    assert len(terms) >= term_count and collect_sorted_rows(
        matches_df, "id", "term"
    ) == sorted(expected)


def test_search_by_term_file_matches_search_by_term_list(
    spark, awkward_input, tmp_path, output, store
):
    terms = ["status:PAID", "status:won", "Invoice", "ed", "no such words"]
    (tmp_path / "terms.txt").write_text("\n".join(terms))
    list_matches_df = fieldledger.search_jobs_by_terms(
        spark, awkward_input, terms=terms
    )
    expected = sorted(
        (row.job_id, term.lower())
        for row in list_matches_df.collect()
        for term in row.matched_terms
    )
    file_matches_df = fieldledger.search_jobs_by_term_table(
        spark, awkward_input, output, str(tmp_path / "terms.txt")
    )
    assert collect_sorted_rows(file_matches_df, "job_id", "term") == expected != []
    assert dict(store().read("term_hits").collect())["no such words"] == 0
