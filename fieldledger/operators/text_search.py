"""Substring search of a DataFrame of texts for a DataFrame of terms, using an inverted trigram index.

A text that contains a term contains all of its trigrams. Each term is therefore looked up by its rarest trigram, and
only the texts with that trigram are searched. Terms of one or two characters are used directly as index keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.dedupe import first_per_key
from fieldledger.operators.lookup import (
    join_lookup,
    join_lookup_adaptive,
    stage_and_check_broadcast,
)
from fieldledger.operators.staging import stage

NGRAM_SIZE = 3
# Terms that share a trigram are split into buckets of roughly this size.
TERMS_PER_LIST = 1000


def _extract_ngrams(text: str, size: int) -> Column:
    """Extract the distinct, overlapping character n-grams of length `size` in a single scan of the text."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `term`) pairs where the term is an exact substring of a text with that id.

    `texts` has `id` and `text`, and `terms` has `term`. Null texts match nothing, and null or empty terms are
    ignored. To limit skew, a frequent trigram is spread across tasks by text, and its terms are split into buckets.
    """
    size = F.least(F.length("term"), F.lit(NGRAM_SIZE))
    staged_terms = stage(
        terms.select("term").filter(F.col("term") != "").distinct(),
        {"sizes": F.collect_set(size)},
    )
    sizes = sorted(staged_terms.figures["sizes"]) or [NGRAM_SIZE]
    term_ngrams = F.when(size < NGRAM_SIZE, F.array("term")).otherwise(
        _extract_ngrams("term", NGRAM_SIZE)
    )
    term_ngrams_df = stage(
        staged_terms.rows.select("term", F.explode(term_ngrams).alias("gram"))
    ).rows

    # Index texts by a surrogate key so that a long text is not copied for each of its trigrams.
    numbered_df = texts.select("id", "text").filter(F.col("text") != "")
    numbered_df = stage(
        numbered_df.withColumn("text_number", F.monotonically_increasing_id())
    ).rows
    postings_df = numbered_df.select(
        "text_number",
        F.explode(F.concat(*(_extract_ngrams("text", n) for n in sizes))).alias("gram"),
    )
    query_ngrams_df = term_ngrams_df.select("gram").distinct()
    index_df = stage(
        join_lookup_adaptive(
            postings_df, query_ngrams_df, "gram", spread_by="text_number", how="inner"
        )
    ).rows

    doc_freq_df = index_df.groupBy("gram").agg(F.count("*").alias("texts"))
    scored_ngrams_df = join_lookup_adaptive(
        term_ngrams_df, doc_freq_df, "gram", spread_by="term"
    )
    rarest_df = stage(
        first_per_key(scored_ngrams_df, ["term"], ["texts", "gram"]).filter(
            F.isnotnull("texts")
        )
    ).rows
    bucket_counts_df = rarest_df.groupBy("gram").agg(
        F.ceil(F.count("*") / TERMS_PER_LIST).alias("parts")
    )
    bucket_counts_df, can_broadcast = stage_and_check_broadcast(bucket_counts_df)

    def assign_buckets(df: DataFrame, spread_by: str, bucket: Column) -> DataFrame:
        bucketed_df = join_lookup(
            df, bucket_counts_df, "gram", spread_by, "inner", can_broadcast
        ).withColumn("part", bucket)
        return bucketed_df.select(spread_by, F.struct("gram", "part").alias("list"))

    term_buckets_df = (
        assign_buckets(rarest_df, "term", F.pmod(F.xxhash64("term"), "parts"))
        .groupBy("list")
        .agg(F.collect_list("term"))
    )
    text_buckets_df = assign_buckets(
        index_df,
        "text_number",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)),
    )
    candidates_df = join_lookup_adaptive(
        text_buckets_df.join(numbered_df, "text_number"),
        term_buckets_df.toDF("list", "terms"),
        "list",
        spread_by="text_number",
        how="inner",
    )
    matched_terms = F.filter("terms", lambda term: F.col("text").contains(term))
    return candidates_df.select("id", F.explode(matched_terms).alias("term")).distinct()
