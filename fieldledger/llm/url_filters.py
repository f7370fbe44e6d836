"""Point-in-time filtering of crawl captures against URL blocklists and allowlists.

Lists change over time: a hacked site may be listed for a month, or a domain may change owners. Applying the current
list would drop good captures and keep bad ones, so the change log is converted to validity intervals and captures are
joined to them as of their fetch time.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.operators.lookup import join_lookup_adaptive, stage_and_check_broadcast
from fieldledger.operators.staging import stage

# Each pattern's history is binned into equal-length periods of about this many changes. A capture joins to only one.
CHANGES_PER_PERIOD = 16
# In ascending precedence, used to break ties between changes to a pattern with the same timestamp.
ACTIONS = ["remove", "allow", "block"]
# Matches an optional scheme, optional credentials, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _period_index(timestamp: Column) -> Column:
    """Return the index of the period in a pattern's history that contains `timestamp`. The last one is open-ended."""
    elapsed_seconds = F.unix_seconds(
        F.least(timestamp, F.col("last_change"))
    ) - F.unix_seconds("first_change")
    return F.floor(elapsed_seconds / F.col("period_seconds"))


def _summarise_change_history(changes_df: DataFrame) -> DataFrame:
    span_seconds = (
        F.unix_seconds(F.max("valid_from")) - F.unix_seconds(F.min("valid_from")) + 1
    )
    return changes_df.groupBy("pattern").agg(
        F.min("valid_from").alias("first_change"),
        F.max("valid_from").alias("last_change"),
        F.ceil(span_seconds / F.ceil(F.count("*") / CHANGES_PER_PERIOD)).alias(
            "period_seconds"
        ),
    )


def _validity_intervals(changes_df: DataFrame, histories_df: DataFrame) -> DataFrame:
    """Return one row per list entry and `period` in which it is valid. `valid_to` is null for current entries."""
    binned_df = join_lookup_adaptive(
        changes_df, histories_df, "pattern", spread_by="valid_from"
    )
    binned_df = binned_df.withColumn("period", _period_index(F.col("valid_from")))
    # A change is valid until the next change in its period or, if there is none, the first change in a later period.
    next_period_first_change = F.lead("opening").over(
        Window.partitionBy("pattern").orderBy("period")
    )
    next_periods_df = (
        binned_df.groupBy("pattern", "period")
        .agg(F.min("valid_from").alias("opening"))
        .select("pattern", "period", next_period_first_change.alias("next"))
    )
    next_in_period = F.lead("valid_from").over(
        Window.partitionBy("pattern", "period").orderBy("valid_from")
    )
    return (
        binned_df.join(next_periods_df, ["pattern", "period"])
        .withColumn("valid_to", F.coalesce(next_in_period, "next"))
        .filter(F.col("action") != "remove")
        .withColumn(
            "period", F.explode(F.sequence("period", _period_index(F.col("valid_to"))))
        )
        .select("pattern", "period", "action", "category", "valid_from", "valid_to")
    )


def filter_captures(captures_df: DataFrame, list_changes_df: DataFrame) -> DataFrame:
    """Flag each capture as `blocked` or not, according to the most specific list entry active at its fetch time.

    `captures_df` has `page_id`, `url` and `fetched_at`. `list_changes_df` has `pattern`, `action` ('block', 'allow' or
    'remove'), `effective_at` and `category`. A pattern is a domain, which also matches its subdomains, with an optional
    prefix of path segments. Specificity is ranked by number of host labels, then by number of path segments. Scheme,
    credentials, port, query, fragment and host case are ignored. A change is valid from its timestamp (inclusive) until
    the pattern's next change (exclusive).

    Returns the three capture columns, `blocked`, and the matched entry's `pattern`, `action`, `category`, `valid_from`
    and `valid_to`, which are null if no entry matches.

    Captures are deduplicated. A capture without a host or fetch time matches nothing, ids may be null, and URLs may be
    of any length. Changes without a host, timestamp or known action are ignored. For equal timestamps, 'block' takes
    precedence over 'allow', and 'allow' over 'remove'. Other columns are ignored. An empty list blocks nothing, and an
    empty `captures_df` gives an empty result.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    change = F.struct(
        F.array_position(F.lit(ACTIONS), F.col("action")).alias("precedence"),
        "action",
        "category",
    )
    staged_changes = stage(
        list_changes_df.filter(
            F.isnotnull("effective_at")
            & F.col("action").isin(ACTIONS)
            & (F.size(labels) > 0)
        )
        .groupBy(
            _build_url_pattern(labels, segments).alias("pattern"),
            F.col("effective_at").alias("valid_from"),
        )
        .agg(F.max(change).alias("change"))
        .select("pattern", "valid_from", "change.action", "change.category"),
        {"labels": F.max(F.size(labels)), "segments": F.max(F.size(segments))},
    )
    histories_df = stage(_summarise_change_history(staged_changes.rows)).rows
    intervals_df, can_broadcast = stage_and_check_broadcast(
        _validity_intervals(staged_changes.rows, histories_df)
    )

    # Explode each capture into every pattern that could match it, up to the maximum pattern depth in the list.
    key_cols = ["page_id", "url", "fetched_at"]
    deduped_df = (
        captures_df.select(key_cols)
        .distinct()
        .select(F.struct(*key_cols).alias("capture"))
    )
    url = F.col("capture.url")
    fetched_at = F.col("capture.fetched_at")
    max_labels = F.lit(staged_changes.figures["labels"] or 1)
    max_segments = F.lit(staged_changes.figures["segments"] or 0)
    candidates_df = (
        deduped_df.select(
            "capture",
            _host_labels(url).alias("labels"),
            _path_segments(url).alias("segments"),
        )
        .filter(F.size("labels") > 0)
        .withColumn(
            "n_labels",
            F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), max_labels))),
        )
        .withColumn(
            "n_segments",
            F.explode(F.sequence(F.lit(0), F.least(F.size("segments"), max_segments))),
        )
        .select(
            "capture",
            "n_labels",
            "n_segments",
            _build_url_pattern(
                F.slice("labels", -F.col("n_labels"), F.col("n_labels")),
                F.slice("segments", 1, F.col("n_segments")),
            ).alias("pattern"),
        )
    )
    matches_df = join_lookup_adaptive(
        candidates_df, histories_df, "pattern", spread_by="capture", how="inner"
    )
    entry = F.struct(
        "n_labels",
        "n_segments",
        "pattern",
        "action",
        "category",
        "valid_from",
        "valid_to",
    )
    active_matches_df = (
        matches_df.withColumn("period", _period_index(fetched_at))
        .join(
            F.broadcast(intervals_df) if can_broadcast else intervals_df,
            ["pattern", "period"],
        )
        .filter(
            (F.col("valid_from") <= fetched_at)
            & (F.isnull("valid_to") | (fetched_at < F.col("valid_to")))
        )
        .select("capture", entry.alias("entry"))
    )
    return (
        active_matches_df.unionByName(deduped_df, allowMissingColumns=True)
        .groupBy("capture")
        .agg(F.max("entry").alias("entry"))
        .select(
            "capture.*",
            F.equal_null("entry.action", F.lit("block")).alias("blocked"),
            "entry.*",
        )
        .drop("n_labels", "n_segments")
    )


def filter_crawl(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag blocked rows in the `captures` table using the `url_list_changes` table."""
    captures_df = spark.read.parquet(f"{input_dir}/captures.parquet")
    list_changes_df = spark.read.parquet(f"{input_dir}/url_list_changes.parquet")
    verdicts_df = filter_captures(captures_df, list_changes_df)
    if output_dir:
        verdicts_df.write.parquet(f"{output_dir}/url_verdicts.parquet")
    return verdicts_df
