"""Match all jobs against an arbitrarily large table of search terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import STATUS_SEARCH_PREFIX, job_status
from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.staging import stage
from fieldledger.operators.text_search import find_terms
from fieldledger.sinks.run import Run
from fieldledger.sources.feed import get_latest_jobs

# Columns of `job_search_hits` whose values are the default search terms.
KNOWN_PHRASE_COLUMNS = (
    "job_type_name",
    "job_status_name",
    "brief_description",
    "site_visit_title",
)


def find_matching_jobs(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each matching (`job_id`, `term`) pair. Matching is case-insensitive and terms are returned in lowercase.

    'status:x' matches jobs with exactly that status. Any other term is searched for in the status and both descriptions.
    """
    search_columns = {
        "status": job_status(),
        "brief": "brief_description",
        "long": "description",
    }
    normalized_jobs = stage(
        jobs.select(
            "job_id",
            *(F.lower(col).alias(name) for name, col in search_columns.items())
        )
    ).rows
    terms = terms.select(F.lower("term").alias("term")).distinct()
    is_status_term = F.col("term").startswith(STATUS_SEARCH_PREFIX)

    statuses = normalized_jobs.select(
        "job_id", F.concat(F.lit(STATUS_SEARCH_PREFIX), "status").alias("term")
    )
    status_matches = join_lookup_adaptive(
        statuses, terms.filter(is_status_term), "term", spread_by="job_id", how="inner"
    )
    texts = normalized_jobs.select(
        F.col("job_id").alias("id"),
        F.explode(F.array_distinct(F.array(*search_columns))).alias("text"),
    )
    return (
        find_terms(texts, terms.filter(~is_status_term))
        .toDF("job_id", "term")
        .unionByName(status_matches)
    )


def search_jobs_by_term_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    terms_file: str | None = None,
) -> DataFrame:
    """Search jobs for the terms in `terms_file` (one per line) and return each matching (`job_id`, `term`) pair.

    Without a file, the terms default to the job types, statuses, titles and brief descriptions in the search hits.
    Match counts per term are written to `term_hits`, including terms with no matches.
    """
    with Run(spark, input_dir, output_dir).step("search-term-table") as step:
        if terms_file:
            terms = spark.read.text(terms_file).toDF("term")
        else:
            terms = step.run.table("job_search_hits").select(
                F.explode(F.array(*KNOWN_PHRASE_COLUMNS)).alias("term")
            )
        terms = stage(
            terms.select(F.lower("term").alias("term"))
            .filter(F.trim("term") != "")
            .distinct()
        )
        matches_write = step.replace(
            "term_matches",
            find_matching_jobs(get_latest_jobs(step.run.table("job_feed")), terms.rows),
        )
        matches = matches_write.result().rows
        hit_counts = matches.groupBy("term").agg(F.count("*").alias("jobs"))
        step.replace(
            "term_hits", terms.rows.join(hit_counts, "term", "left").fillna(0, "jobs")
        )
        step.report(terms=terms.count, matches=matches_write)
    return matches
