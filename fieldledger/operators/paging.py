"""Apply pagination stop conditions to crawled pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.values import false_if_null
from fieldledger.operators.dedupe import ARRIVAL_ORDER, descending, first_per_key
from fieldledger.operators.ordering import add_exclusive_prefix_sums


def mark_reachable_pages(pages_df: DataFrame, crawl_keys: Sequence[str]) -> DataFrame:
    """Flag the pages that are reachable by paginating from page 1 of each crawl.

    `pages_df` has `page_no`, `size` (null for an invalid response) and `is_final`. Pagination stops
    at a missing or empty page and after a final one. The result has the latest valid response for
    each page, with `reached` and `items_before`, the number of items on earlier pages. Crawls
    without any valid page keep a row with a null size.
    """
    has_valid_page_no = F.col("page_no") >= 1
    normalized_df = pages_df.withColumns(
        {
            "size": F.when(has_valid_page_no, F.col("size")),
            "page_no": F.when(has_valid_page_no, F.col("page_no")).otherwise(0),
        }
    )
    latest_df = first_per_key(
        normalized_df,
        [*crawl_keys, "page_no"],
        [F.isnull("size"), *descending(*ARRIVAL_ORDER)],
    )

    # A page is reachable only if every earlier page exists and has a next page, so counting those pages is enough.
    has_next = false_if_null((F.col("size") > 0) & ~F.col("is_final")).cast("int")
    totals_df = add_exclusive_prefix_sums(
        latest_df,
        crawl_keys,
        "page_no",
        {"_leading": has_next, "items_before": F.col("size")},
    )
    reached = F.isnotnull("size") & (F.col("_leading") == F.col("page_no") - 1)
    return totals_df.withColumn("reached", reached).drop("_leading")


def summarize_crawls(pages_df: DataFrame, crawl_keys: Sequence[str]) -> DataFrame:
    """Summarize `mark_reachable_pages` output per crawl: counts, stop reason and whether the final page was reached."""
    reached, size = F.col("reached"), F.col("size")
    reached_end = false_if_null(F.bool_or(reached & F.col("is_final")))
    stop_reason = (
        F.when(F.bool_or(reached & (size == 0)), "empty_page")
        .when(reached_end, "last_page")
        .otherwise("missing_page")
    )
    return pages_df.groupBy(*crawl_keys).agg(
        F.count_if(reached & (size > 0)).alias("pages_read"),
        F.zeroifnull(F.sum(F.when(reached, size))).alias("items_read"),
        F.zeroifnull(F.sum(F.when(~reached, size))).alias("items_unread"),
        stop_reason.alias("stop_reason"),
        reached_end.alias("reached_end"),
    )
