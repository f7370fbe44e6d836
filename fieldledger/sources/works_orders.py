"""Transformations for works orders, which record work on a job that may already have been invoiced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.dedupe import drop_duplicates_by_key


def get_uninvoiced_orders(works_orders: DataFrame) -> DataFrame:
    """Return orders where both `invoice` and `invoices` are null, deduplicated by `works_order_id`."""
    uninvoiced_df = works_orders.filter(
        F.isnull("invoice") & F.isnull("invoices")
    ).drop("invoice", "invoices")
    return drop_duplicates_by_key(uninvoiced_df, "works_order_id")


def extract_embedded_invoices(works_orders: DataFrame) -> DataFrame:
    """Return one row per embedded invoice, with its `position`. `invoices` takes precedence over `invoice`."""
    invoiced_df = works_orders.filter(
        F.isnotnull("invoice") | F.isnotnull("invoices")
    ).select(
        "works_order_id", F.ifnull("invoices", F.array("invoice")).alias("invoices")
    )
    exploded_df = drop_duplicates_by_key(invoiced_df, "works_order_id").select(
        "works_order_id", F.posexplode("invoices").alias("position", "invoice")
    )
    return exploded_df.filter(F.isnotnull("invoice"))
