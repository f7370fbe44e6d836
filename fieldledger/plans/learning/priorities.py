"""Train models that predict invoice likelihood and quote acceptance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.statuses import invoice_score, job_status
from fieldledger.functions.times import parse_timestamp, parse_utc_date
from fieldledger.functions.values import any_of, as_string, first_positive
from fieldledger.operators.staging import build_count_metrics, stage
from fieldledger.plans.learning import model
from fieldledger.plans.quotes.followups import get_quote_decisions
from fieldledger.settings import DEFAULT_RUN_TIME
from fieldledger.sinks.run import Run
from fieldledger.sources.documents import select_from_latest_documents
from fieldledger.sources.feed import get_latest_jobs
from fieldledger.sources.quotes import join_cards_with_quotes

_AGE_BOUNDS_DAYS = (3, 7, 14, 21, 30, 45, 60, 90, 180, 365)
_QUOTE_TOTAL_BOUNDS = tuple(round(25 * 1.6**exponent) for exponent in range(16))
_LINE_COUNT_BOUNDS = (1, 2, 4, 8)


def learn_invoice_likelihood(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Predict the probability that each job has invoices, with features from summaries and labels from documents.

    The report compares the model's ROC AUC with that of the heuristic score it can replace.
    """
    with Run(spark, input_dir, output_dir, run_time).step("invoice-likelihood") as step:
        run = step.run
        invoice_paths = (
            "payload.invoices",
            "payload.job_card.invoices",
            "job.invoices",
        )
        has_invoices = any_of(F.array_size(f"{path}.id") > 0 for path in invoice_paths)
        labels = select_from_latest_documents(
            run.table("job_details"), has_invoices.alias("label")
        )
        tokens = model.combine_tokens(
            model.tokenize_category("status", job_status()),
            model.tokenize_words("status", job_status()),
            model.tokenize_words("type", "job_type_name"),
            model.tokenize_words("description", "brief_description"),
            model.levels(
                "age",
                F.datediff(F.lit(run.date), parse_utc_date("created_at")),
                _AGE_BOUNDS_DAYS,
            ),
        )
        jobs = get_latest_jobs(run.table("job_feed")).join(labels, "job_id", "left")
        split = model.assign_split("label", "unlabelled").alias("split")
        examples = stage(
            jobs.select(
                "job_id",
                split,
                "label",
                tokens,
                invoice_score(run.time).alias("hand_set_score"),
            ),
            build_count_metrics("split", "train"),
        )
        scored = model.fit_and_score(
            step, examples.rows, examples.figures["train"]
        ).drop("tokens")
        write_result = step.replace(
            "invoice_likelihood", scored, model.build_error_metrics()
        ).result()

        scores = {
            "model": F.col("probability") * 1000,
            "hand_set_score": F.col("hand_set_score"),
        }
        step.report(
            **write_result.figures,
            ranking_quality=model.ranking_quality(write_result.rows, scores),
        )
        return write_result.rows.drop("hand_set_score")


def learn_quote_acceptance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each quote's acceptance probability and expected value, training on accepted and rejected quotes.

    Open quotes are written to `open_quotes`, sorted by expected value in descending order.
    """
    with Run(spark, input_dir, output_dir).step("quote-acceptance") as step:
        run = step.run
        services = F.col("line_items.name").alias("services")
        quotes = join_cards_with_quotes(
            run.table("job_cards"), run.table("quote_totals"), "total", services
        )
        labels = get_quote_decisions(run.table("job_feed")).withColumnRenamed(
            "accepted", "label"
        )
        tokens = model.combine_tokens(
            model.levels("total", first_positive("total"), _QUOTE_TOTAL_BOUNDS),
            model.levels("lines", F.array_size("services"), _LINE_COUNT_BOUNDS),
            model.tokenize_words("description", "description"),
            model.tokenize_category(
                "published",
                as_string(F.isnotnull(parse_timestamp("quote_published_at"))),
            ),
            *(
                model.tokenize_category(
                    channel, as_string(F.col(f"customer.{channel}") != "")
                )
                for channel in ("email", "phone", "mobile")
            ),
        )
        split = model.assign_split("label", "open").alias("split")
        labelled = quotes.join(labels, "job_id", "left")
        examples = stage(
            labelled.select(
                "job_id", split, "label", F.col("total").alias("quote_total"), tokens
            ),
            build_count_metrics("split", "train"),
        )
        scored = model.fit_and_score(
            step, examples.rows, examples.figures["train"]
        ).drop("tokens")
        with_expected_value = scored.withColumn(
            "expected_value", F.col("probability") * F.col("quote_total")
        )
        write_result = step.replace(
            "quote_acceptance", with_expected_value, model.build_error_metrics()
        ).result()

        open_quotes = write_result.rows.filter(F.col("split") == "open")
        step.replace(
            "open_quotes",
            open_quotes.orderBy(F.desc_nulls_last("expected_value"), "job_id"),
        )
        roc_auc = model.ranking_quality(
            write_result.rows, {"model": F.col("probability") * 1000}
        )
        step.report(**write_result.figures, ranking_quality=roc_auc)
        return write_result.rows
