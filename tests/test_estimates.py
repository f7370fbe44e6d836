"""Tests for sampling, approximate aggregations and models, validated against exact results and held-out jobs."""

import bisect
import math
import random
from decimal import Decimal

import pytest

import fieldledger
from fieldledger.expected import load_expected_sql
from tests.building import make_document, collect_sorted_rows
from tests.comparing import assert_same_rows, query_duckdb


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward_input) -> str:
    return awkward_input if request.param == "awkward" else str(sample_data / "sf0.1")


def test_approx_daily_reach_is_within_five_percent(spark, folder):
    exact_sql = """
        WITH feed AS (SELECT timezone('UTC', fetched_at)::DATE AS day, job_id, customer_id FROM job_feed)
        SELECT day, count(*) AS row_count, count(DISTINCT job_id) AS jobs, count(DISTINCT customer_id) AS customers,
            (SELECT count(DISTINCT job_id) FROM feed WHERE day BETWEEN f.day - 6 AND f.day) AS jobs_7d
        FROM feed f GROUP BY day ORDER BY day"""
    estimates = (
        fieldledger.approx_daily_feed_reach(spark, folder).orderBy("day").collect()
    )
    for actual, expected in zip(
        estimates, query_duckdb(folder, exact_sql).to_pylist(), strict=True
    ):
        assert (actual.day, actual.row_count) == (
            expected["day"],
            expected["row_count"],
        )
        for column in ("jobs", "customers", "jobs_7d"):
            assert abs(actual[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_approx_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT modified::DATE AS day, list(lag ORDER BY lag) AS lags
        FROM (
            SELECT modified, (epoch_us(min(fetched_at)) - epoch_us(modified)) / 1e6 AS lag
            FROM (SELECT *, ({load_expected_sql("instant").replace("$1", "date_last_modified")}) AS modified FROM job_feed)
            WHERE job_id IS NOT NULL AND modified IS NOT NULL GROUP BY job_id, modified
        ) GROUP BY day ORDER BY day"""
    estimates = (
        fieldledger.approx_sync_lag_quantiles(spark, folder).orderBy("day").collect()
    )
    for actual, expected in zip(
        estimates, query_duckdb(folder, exact_sql).to_pylist(), strict=True
    ):
        lags = expected["lags"]
        assert actual[:3] == (
            expected["day"],
            len(lags),
            sum(lag > 1800 for lag in lags),
        )
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            ranks = range(
                bisect.bisect_left(lags, value) + 1,
                bisect.bisect_right(lags, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 0.005 * len(lags) + 1
                for rank in ranks
            )


def test_control_sample_depends_only_on_job_id(spark, make_input):
    likely_docs = [make_document(-1), make_document(-2, job_type_name="Repair quote")]
    likely_docs += [make_document(-3, job_type_name="Quote", status_name="DONE")]
    likely_docs += [
        make_document(-4, job_type_name="Quote", brief_description="billboard")
    ]
    other_docs = [
        make_document(i * 5, job_type_name="Quote", job_status="Paid")
        for i in range(2000)
    ]
    sample_df = fieldledger.likely_invoiced_sample(
        spark, make_input(job_details=likely_docs + other_docs)
    )
    rows = collect_sorted_rows(sample_df, "job_id", "reason")
    assert rows[:4] == [(job_id, "likely") for job_id in range(-4, 0)] and {
        reason for _, reason in rows[4:]
    } == {"sampled"}
    assert abs(len(rows[4:]) - 400) <= 2 * math.sqrt(2000) + 1

    subset_sample_df = fieldledger.likely_invoiced_sample(
        spark, make_input(job_details=other_docs[999::-1])
    )
    assert collect_sorted_rows(subset_sample_df, "job_id") == [
        job_id for job_id, _ in rows[4:] if job_id < 5000
    ]


def test_short_candidate_list_preserves_order_and_is_padded_with_remaining_jobs(
    spark, make_input
):
    input_dir = make_input(
        job_feed=[
            {"job_id": job_id, "job_status": "Paid" if job_id == 20 else ""}
            for job_id in range(1, 21)
        ]
    )
    assert collect_sorted_rows(
        fieldledger.invoice_likelihood_top50(spark, input_dir), "rank", "job_id"
    )[-1] == (20, 20)
    candidates = collect_sorted_rows(
        fieldledger.tiered_invoice_candidates(spark, input_dir),
        "slot",
        "tier",
        "job_id",
    )
    assert candidates == [
        (1, 1, 20),
        *((job_id + 1, 4, job_id) for job_id in range(1, 20)),
    ]


def compute_test_and_baseline_mse(predictions) -> tuple[float, float]:
    """Return the test-split MSE of the model and of a baseline that always predicts the training positive rate."""
    train_labels = [row.label for row in predictions if row.split == "train"]
    test_rows = [row for row in predictions if row.split == "test"]
    positive_rate = sum(train_labels) / len(train_labels)
    assert all(0 <= row.probability <= 1 for row in predictions)
    return (
        sum((row.probability - row.label) ** 2 for row in test_rows) / len(test_rows),
        sum((positive_rate - row.label) ** 2 for row in test_rows) / len(test_rows),
    )


def test_invoice_model_outperforms_baseline_and_heuristic_score(
    spark, sample_data, output, store
):
    input_dir = str(sample_data / "sf0.1")
    predictions_df = fieldledger.learn_invoice_likelihood(spark, input_dir, output)
    labels_sql = f"""
        SELECT job_id, CASE WHEN job IS NULL THEN 'unlabelled' WHEN job_id % 5 = 0 THEN 'test' ELSE 'train' END,
            CASE WHEN job IS NOT NULL
                THEN len(list_concat(payload.invoices, payload.job_card.invoices, job.invoices, [])) > 0 END
        FROM ({load_expected_sql("latest_feed")}) LEFT JOIN ({load_expected_sql("latest_documents")}) USING (job_id)"""
    assert_same_rows(
        predictions_df.drop("probability"), query_duckdb(input_dir, labels_sql)
    )

    test_mse, baseline_mse = compute_test_and_baseline_mse(predictions_df.collect())
    report = store().progress("invoice-likelihood")
    assert test_mse < 0.5 * baseline_mse
    assert [
        report["test_squared_error"],
        report["constant_squared_error"],
    ] == pytest.approx([test_mse, baseline_mse])
    assert (
        report["ranking_quality"]["model"]
        > report["ranking_quality"]["hand_set_score"]
        > 0.5
    )


def test_quote_model_outperforms_baseline_and_sorts_open_quotes_by_expected_value(
    spark, sample_data, output, store
):
    predictions = fieldledger.learn_quote_acceptance(
        spark, str(sample_data / "sf0.1"), output
    ).collect()
    test_mse, baseline_mse = compute_test_and_baseline_mse(predictions)
    assert test_mse < 0.95 * baseline_mse
    for row in predictions:
        assert row.expected_value == (
            None
            if row.quote_total is None
            else row.probability * float(row.quote_total)
        )

    file_order_df = (
        store()
        .read("open_quotes")
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )
    values = [
        row.expected_value
        for row in file_order_df.collect()
        if row.expected_value is not None
    ]
    assert values == sorted(values, reverse=True) and len(values) > 100


def test_held_out_labels_do_not_leak_into_training(spark, make_input):
    rng = random.Random(1)
    feed = [
        {
            "job_id": job_id,
            "job_status": rng.choice(["Paid", "Won"]) if job_id % 5 else "Unseen",
        }
        for job_id in range(60)
    ]

    def train_and_predict(test_label: bool) -> list:
        labels = [
            row["job_status"] == "Paid" if row["job_id"] % 5 else test_label
            for row in feed
        ]
        details = [
            make_document(job_id, invoices=[None] * label)
            for job_id, label in enumerate(labels)
        ]
        predictions_df = fieldledger.learn_invoice_likelihood(
            spark, make_input(job_feed=feed, job_details=details)
        )
        return collect_sorted_rows(predictions_df, "job_id", "probability")

    assert train_and_predict(True) == train_and_predict(False)


@pytest.mark.parametrize(
    ("status", "least", "most"), [("Won", 0.8, 1), ("Quote Sent", 0.5, 0.5)]
)
def test_quote_model_handles_single_class_or_unlabelled_data(
    spark, make_input, status, least, most
):
    input_dir = make_input(
        job_feed=[{"job_id": job_id, "job_status": status} for job_id in range(20)],
        job_cards=[{"job_id": job_id, "quote_id": job_id % 2} for job_id in range(20)],
        quote_totals=[{"quote_id": 0}, {"quote_id": 1, "total": Decimal(-5)}],
    )
    probabilities = collect_sorted_rows(
        fieldledger.learn_quote_acceptance(spark, input_dir), "probability"
    )
    assert (
        len(probabilities) == 20
        and least <= probabilities[0]
        and probabilities[-1] <= most
    )
