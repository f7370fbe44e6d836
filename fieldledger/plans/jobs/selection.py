"""Job filtering, sampling, ranking and batching."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions import statuses
from fieldledger.functions.job_numbers import job_number, job_number_sort_key
from fieldledger.functions.times import parse_timestamp
from fieldledger.functions.values import any_of, contains_any
from fieldledger.operators.dedupe import ARRIVAL_ORDER, first_per_key, top_n_per_key
from fieldledger.operators.ordering import add_global_row_number
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sources.documents import select_from_latest_documents
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.tables import read_table

# Number of newest jobs to fall back on when a filter matches none, and the largest job count that skips ranking.
FALLBACK_JOB_LIMIT = 20
UNRANKED_JOB_LIMIT = 20

# Cumulative candidate limit for each tier: the three billing indicators, then a catch-all.
TIER_LIMITS = (20, 40, 60, 20)


def invoiceable_job_flags(
    spark: SparkSession, input_dir: str, terms: Sequence[str] = statuses.BILLED_TERMS
) -> DataFrame:
    """Flag each job against the filters that syncs use to decide whether to look up invoices.

    `terms` are the search terms for `status_contains`; if empty, every job matches that filter.
    """
    status = statuses.job_status()
    return get_latest_jobs(read_table(spark, input_dir, "job_feed")).select(
        "job_id",
        status.alias("status"),
        statuses.status_matches(status, terms).alias("status_contains"),
        statuses.is_billable().alias("status_exact"),
        contains_any("status_name", statuses.FINISHED_TERMS).alias("status_pattern"),
        statuses.has_financial_activity().alias("financial_activity"),
    )


def search_jobs_by_terms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    terms: Sequence[str] = statuses.NON_ACTIVE_SEARCHES,
) -> DataFrame:
    """Run several searches in one pass and return one row per matching job, with its matched terms.

    'status:x' filters on that status. Any other term is matched against the status and both descriptions.
    """
    with Run(spark, input_dir, output_dir).step("search-jobs") as step:
        status = statuses.job_status()
        predicates = statuses.build_search_predicates(
            terms, status, "brief_description", "description"
        )
        matched_terms = F.array_compact(
            F.array(
                *(F.when(predicate, term) for term, predicate in predicates.items())
            ).cast("array<string>")
        )
        matched_jobs = (
            get_latest_jobs(step.run.table("job_feed"))
            .filter(any_of(predicates.values()))
            .select(
                "job_id", status.alias("status"), matched_terms.alias("matched_terms")
            )
            .withColumn("last_term", F.element_at("matched_terms", -1))
        )
        hit_metrics = {
            term: F.count_if(F.array_contains("matched_terms", term)) for term in terms
        }
        write_result = step.replace(
            "search_results", matched_jobs, hit_metrics
        ).result()
        step.report(hits=write_result.figures, distinct_jobs=write_result.count)
        return write_result.rows


def likely_invoiced_sample(
    spark: SparkSession, input_dir: str, control_share: float = 0.2
) -> DataFrame:
    """Return all jobs likely to have invoices, plus a control sample of the rest.

    Sampling is based on a hash of the job id, so it is deterministic across runs.
    """
    normalized_hash = F.xxhash64("job_id") / 2.0**64 + 0.5
    reason = F.when(statuses.is_likely_invoiced("job"), "likely").when(
        normalized_hash < control_share, "sampled"
    )
    return select_from_latest_documents(
        read_table(spark, input_dir, "job_details"), reason.alias("reason")
    ).filter(F.isnotnull("reason"))


def invoice_likelihood_top50(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    count: int = 50,
) -> DataFrame:
    """Return the top jobs by heuristic invoice score. Inputs of 20 jobs or fewer stay in arrival order."""
    jobs = get_latest_jobs(read_table(spark, input_dir, "job_feed"))
    scored = jobs.select(
        "job_id", *ARRIVAL_ORDER, statuses.invoice_score(run_time).alias("score")
    )
    # Limit the rows passed to collect_list. One row over UNRANKED_JOB_LIMIT is enough to detect that ranking is needed.
    top_jobs = scored.orderBy(F.desc("score"), *ARRIVAL_ORDER).limit(
        max(count, UNRANKED_JOB_LIMIT + 1)
    )

    def collect_sorted(sort_key: Column) -> Column:
        return F.sort_array(
            F.collect_list(
                F.struct(sort_key.alias("weight"), *ARRIVAL_ORDER, "job_id", "score")
            )
        )

    ranking = F.when(
        F.count("*") > UNRANKED_JOB_LIMIT, collect_sorted(-F.col("score"))
    ).otherwise(collect_sorted(F.lit(0)))
    ranked = top_jobs.agg(F.slice(ranking, 1, count).alias("jobs")).select(
        F.posexplode("jobs").alias("place", "job")
    )
    return ranked.select("job.job_id", (F.col("place") + 1).alias("rank"), "job.score")


def tiered_invoice_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select distinct jobs to check for invoices, tier by tier, starting with the strongest billing indicator."""
    tier_conditions = [*statuses.billing_indicators(), F.lit(True)]
    tiers = F.array_compact(
        F.array(
            *(
                F.when(condition, tier)
                for tier, condition in enumerate(tier_conditions, 1)
            )
        )
    )
    candidates = get_latest_jobs(read_table(spark, input_dir, "job_feed")).withColumn(
        "tier", F.explode(tiers)
    )
    # A tier adds or skips as duplicates at most its limit in total, so later candidates cannot affect the result.
    top_per_tier = top_n_per_key(
        candidates, ["tier"], ARRIVAL_ORDER, max(TIER_LIMITS), "place"
    )

    def append_if_eligible(acc: Column, candidate: Column) -> Column:
        is_under_limit = F.size(acc) < F.element_at(
            F.lit(list(TIER_LIMITS)), candidate["tier"]
        )
        is_new = ~F.array_contains(acc["job_id"], candidate["job_id"])
        return F.when(
            is_under_limit & is_new, F.array_append(acc, candidate)
        ).otherwise(acc)

    sorted_candidates = top_per_tier.agg(
        F.sort_array(F.collect_list(F.struct("tier", "place", "job_id"))).alias(
            "offers"
        )
    )
    empty_array = F.array().cast("array<struct<tier: int, place: int, job_id: bigint>>")
    selected = sorted_candidates.select(
        F.posexplode(F.aggregate("offers", empty_array, append_if_eligible)).alias(
            "slot", "offer"
        )
    )
    return selected.select(
        "offer.job_id", "offer.tier", (F.col("slot") + 1).alias("slot")
    )


def creation_sort_key() -> Column:
    """Return the job's creation time in epoch microseconds, or 0 if it is missing or unparseable."""
    return F.zeroifnull(F.unix_micros(parse_timestamp("created_at")))


def newest_jobs(
    spark: SparkSession, input_dir: str, count: int = FALLBACK_JOB_LIMIT
) -> DataFrame:
    """Return the newest jobs by creation time and by job number, the fallback when a sync's filter matches nothing."""
    sort_keys = F.create_map(
        F.lit("created"),
        creation_sort_key(),
        F.lit("number"),
        job_number_sort_key("job_number"),
    )
    jobs = get_latest_jobs(read_table(spark, input_dir, "job_feed")).withColumn(
        "job_number", job_number()
    )
    exploded = jobs.select(
        "job_id", "job_number", F.explode(sort_keys).alias("basis", "newness")
    )
    ranked = top_n_per_key(
        exploded, ["basis"], [F.desc("newness"), "job_id"], count, "rank"
    )
    return ranked.select("basis", "rank", "job_id", "job_number")


def assign_write_batches(
    spark: SparkSession, input_dir: str, batch_size: int = 50, group_size: int = 10
) -> DataFrame:
    """Number jobs by first arrival and assign them to batches and groups for a rate-limited target."""
    if batch_size < 1 or group_size < 1:
        raise ValueError("batch_size and group_size must be at least 1")
    feed = (
        read_table(spark, input_dir, "job_feed")
        .filter(F.isnotnull("job_id"))
        .select("job_id", *ARRIVAL_ORDER)
    )
    numbered, _ = add_global_row_number(
        first_per_key(feed, ["job_id"], ARRIVAL_ORDER), ARRIVAL_ORDER, "seq"
    )
    batch_offset = (F.col("seq") - 1) % batch_size
    return numbered.select(
        "job_id",
        "seq",
        F.ceil(F.col("seq") / batch_size).alias("batch_no"),
        (batch_offset + 1).cast("int").alias("position"),
        (F.floor(batch_offset / group_size) + 1).cast("int").alias("group_no"),
    )
