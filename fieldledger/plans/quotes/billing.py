"""Reconcile quotes against invoices and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.invoice_fields import PLACEHOLDER_PREFIX
from fieldledger.functions.values import MONEY_SUM_TYPE, sum_amounts
from fieldledger.operators.dedupe import drop_duplicates_by_key, first_per_key
from fieldledger.operators.lookup import join_lookup
from fieldledger.sinks.run import Run
from fieldledger.sinks.targets import INVOICES
from fieldledger.sources.quotes import join_cards_with_quotes


def job_billing_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the quoted, invoiced, paid, unbilled and outstanding amounts for each quoted job.

    Also checks that line items sum to the quote's subtotal. Placeholder invoices are excluded; duplicates count once.
    """
    run = Run(spark, input_dir, output_dir)
    invoice_number = F.col("invoice_number")
    valid_invoices = run.table(INVOICES.name).filter(
        (F.col("job_number") != "")
        & (invoice_number != "")
        & ~invoice_number.startswith(PLACEHOLDER_PREFIX)
    )
    invoice_totals = (
        first_per_key(
            valid_invoices,
            ["job_number", "invoice_number"],
            [F.asc_nulls_last("record_id")],
        )
        .groupBy("job_number")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("total").alias("invoiced"),
            F.sum("amount_paid").alias("paid"),
        )
    )
    cards = run.table("job_cards").select(
        "job_id", "quote_id", F.col("internal_id").alias("job_number")
    )
    subtotal_matches = (
        F.col("subtotal") == F.zeroifnull(sum_amounts("line_items.total"))
    ).alias("lines_add_up")
    quotes = join_cards_with_quotes(
        cards.drop("job_number"), run.table("quote_totals"), "total", subtotal_matches
    )
    billing = join_lookup(
        drop_duplicates_by_key(cards.drop("quote_id"), "job_id"),
        invoice_totals,
        "job_number",
        spread_by="job_id",
    )

    invoiced = F.zeroifnull("invoiced")
    paid = F.zeroifnull("paid")
    amounts = {
        "invoiced": invoiced,
        "paid": paid,
        "unbilled": F.col("total") - invoiced,
        "outstanding": invoiced - paid,
    }
    return quotes.join(billing, "job_id").select(
        "job_id",
        "job_number",
        F.col("total").alias("quoted"),
        "lines_add_up",
        F.zeroifnull("invoices").alias("invoice_count"),
        *(amount.cast(MONEY_SUM_TYPE).alias(name) for name, amount in amounts.items()),
    )
