"""Match known names in free text using equi-joins, so that both sides can be of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.dedupe import first_per_key
from fieldledger.operators.lookup import join_lookup, stage_and_check_broadcast

# Length of the name prefix used to find candidate positions in a text. Shorter names are used in full.
_PREFIX_LENGTH = 3


def find_longest_name_matches(
    texts_df: DataFrame, key: str, text_col: str, names_df: DataFrame
) -> DataFrame:
    """For each row of `texts_df` and each `kind` in `names_df`, return the longest `name` that the text contains.

    Ties go to the name that occurs last in the text. Each text offset is joined by prefix to the
    lengths of the candidate names, and the substrings of those lengths are then joined to the names.
    This avoids a cross join with the name list, and each text is joined back only after its candidate
    offsets have been collected into one row.
    """
    name_kinds_df, can_broadcast = stage_and_check_broadcast(
        names_df.groupBy("name").agg(F.collect_set("kind").alias("kinds"))
    )
    lengths_df = name_kinds_df.groupBy(
        F.substring("name", 1, _PREFIX_LENGTH).alias("opening")
    ).agg(F.collect_set(F.length("name")).alias("lengths"))

    def join_inner(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        hashed_df = df.withColumn("_place", F.xxhash64(key, "offset"))
        return join_lookup(
            hashed_df,
            lookup_df,
            join_key,
            spread_by="_place",
            how="inner",
            small=can_broadcast,
        )

    # A lookahead regex extracts the n-gram at every offset in a single scan of the text.
    ngrams = F.regexp_extract_all(
        text_col, F.lit(f"(?s)(?=(.{{1,{_PREFIX_LENGTH}}}))."), 1
    )
    prefixes = F.array_distinct(
        F.array(
            *(F.substring("ahead", 1, width) for width in range(1, _PREFIX_LENGTH + 1))
        )
    )
    prefixes_df = texts_df.select(
        key, F.posexplode(ngrams).alias("offset", "ahead")
    ).select(key, "offset", F.explode(prefixes).alias("opening"))
    candidates_df = (
        join_inner(prefixes_df, lengths_df, "opening")
        .select(key, "offset", F.explode("lengths").alias("length"))
        .groupBy(key)
        .agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    )

    def extract_substring(span: Column) -> Column:
        return F.struct(
            span.offset.alias("offset"),
            F.substr(text_col, span.offset + 1, span.length).alias("name"),
        )

    substrings_df = candidates_df.join(texts_df.select(key, text_col), key).select(
        key, F.inline(F.transform("places", extract_substring))
    )
    matches_df = join_inner(substrings_df, name_kinds_df, "name").withColumn(
        "kind", F.explode("kinds")
    )
    return first_per_key(
        matches_df, [key, "kind"], [F.length("name").desc(), F.desc("offset")]
    ).select(key, "kind", "name")
