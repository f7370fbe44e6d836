"""Join job cards to their quote amounts."""

from pyspark.sql import DataFrame

from fieldledger.functions.values import Value
from fieldledger.operators.dedupe import drop_duplicates_by_key
from fieldledger.operators.lookup import join_lookup


def join_cards_with_quotes(
    job_cards_df: DataFrame,
    quote_totals_df: DataFrame,
    *amount_columns: Value,
    how: str = "inner"
) -> DataFrame:
    """Deduplicate job cards by `job_id` and join each to the given columns of its quote."""
    quotes_df = drop_duplicates_by_key(
        quote_totals_df.select("quote_id", *amount_columns), "quote_id"
    )
    return join_lookup(
        drop_duplicates_by_key(job_cards_df, "job_id"),
        quotes_df,
        "quote_id",
        spread_by="job_id",
        how=how,
    )
