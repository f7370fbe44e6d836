"""Exact deduplication of documents, and removal of boilerplate lines repeated across a site's pages.

Both operators use only built-in Spark functions, and shuffle hashes instead of full text.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.lookup import join_lookup_adaptive
from fieldledger.operators.staging import stage


def exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest", fan_in: int = 8
) -> DataFrame:
    """Group identical texts with a tree merge of sorted digest runs, and select the document to keep in each group.

    Each input partition produces one run. Each round merges `fan_in` adjacent runs into a run with one entry per
    text, holding the selected ID and the running duplicate count. Merged runs are hash-partitioned by digest, so even
    the root is distributed across tasks, and a heavily duplicated text contributes only a few entries per round.
    To guard against collisions, entries with the same SHA-256 merge only if their length and xxHash64 also match.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared in full without normalization, and null is treated as an empty string. Duplicate rows each count
    toward `group_size` and get the same result. A null ID is kept only if its group has no non-null ID. Other columns
    are ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("A round must merge at least two runs")
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]

    text = F.coalesce("text", F.lit(""))
    fingerprint = F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("witness"),
    )
    leaf_runs = stage(
        docs.select(
            "doc_id",
            fingerprint.alias("fingerprint"),
            F.spark_partition_id().alias("run"),
        ),
        {"last_run": F.zeroifnull(F.max("run"))},
    )

    # Wrapping the ID in a struct forces a streaming, sort-based aggregation instead of a hash aggregation.
    runs = leaf_runs.rows.select(
        "run",
        "fingerprint",
        F.when(F.isnotnull("doc_id"), F.struct("doc_id")).alias("winner"),
        F.lit(1).alias("group_size"),
    )
    run_count = leaf_runs.figures["last_run"] + 1
    while True:
        runs = runs.groupBy(
            F.floor(F.col("run") / fan_in).alias("run"), "fingerprint"
        ).agg(
            keep_agg("winner").alias("winner"), F.sum("group_size").alias("group_size")
        )
        run_count = math.ceil(run_count / fan_in)
        if run_count == 1:
            break
    groups = runs.select(
        "fingerprint", F.col("winner.doc_id").alias("keep_id"), "group_size"
    )

    # Join the results back per leaf run to avoid skew from sending all duplicates of a text to one task.
    groups_by_run = (
        leaf_runs.rows.select("run", "fingerprint")
        .distinct()
        .join(groups, "fingerprint")
    )
    return leaf_runs.rows.join(groups_by_run, ["run", "fingerprint"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.equal_null("doc_id", "keep_id").alias("kept"),
        F.lower(F.hex("fingerprint.digest")).alias("text_sha256"),
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the `line` hashes whose page frequency within their site exceeds the boilerplate thresholds."""
    site_page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_counts = (
        pages.select("site", F.explode(F.array_distinct("lines.line")).alias("line"))
        .filter(F.isnotnull("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min(min_pages, 2))
    )
    ratio = F.col("line_pages") / F.col("site_pages")
    line_stats = join_lookup_adaptive(
        line_counts, site_page_counts, "site", spread_by="line"
    )
    return line_stats.filter(
        (ratio > max_ratio) & ((F.col("line_pages") >= min_pages) | (ratio > 0.5))
    ).select("line")


def _find_line_positions(pages: DataFrame, target_lines: DataFrame) -> DataFrame:
    """Return one row per occurrence of a target line in a page, with its `position` and the line and page sizes."""
    lines = pages.select(
        "page", "page_size", F.posexplode_outer("lines").alias("position", "entry")
    )
    non_blank_lines = lines.select("page", "page_size", "position", "entry.*").filter(
        F.isnotnull("line")
    )
    return join_lookup_adaptive(
        non_blank_lines, target_lines, "line", spread_by="page", how="inner"
    )


def _find_redundant_pages(
    pages: DataFrame, frequent_lines: DataFrame, near_dup_threshold: float
) -> DataFrame:
    """Group pages made up mostly of frequent lines by their longest such line, and return all but one per group."""
    longest_line = F.max(
        F.struct("size", (-F.col("position")).alias("earliness"), "line")
    )["line"]
    lines_by_page = _find_line_positions(pages, frequent_lines).groupBy(
        "page", "page_size"
    )
    candidates = lines_by_page.agg(
        F.sum("size").alias("shared_size"), longest_line.alias("article")
    )
    candidates = stage(
        candidates.filter(
            F.col("shared_size") / F.col("page_size") > near_dup_threshold
        ).select("page", "article")
    ).rows
    return candidates.select("page").subtract(
        candidates.groupBy("article").agg(F.min("page")).drop("article")
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    near_dup_threshold: float = 0.8,
) -> DataFrame:
    """Drop lines that appear on more than `max_ratio` of their site's pages and on at least `min_pages` pages.

    The minimum is needed because a single page already exceeds the ratio on a small site. It is waived for lines on
    at least two pages and more than half of a site's pages, so footers are also removed from the smallest sites.

    `site` names the column containing each page's host. Frequencies are computed per site, so one site's footer is
    kept when another site quotes it. A line repeated within a page counts once for that page. To avoid classifying
    mirrored articles as boilerplate, identical pages (including duplicate rows) count once, as do near-duplicates.
    Near-duplicates are pages that would lose more than `near_dup_threshold` of their bytes in a first pass and share
    the same longest frequent line.

    Returns every input row with `text` cleaned and a `lines_dropped` column added, replacing any existing one.

    Lines are split on line feeds and compared without surrounding whitespace; blank lines are kept. A null text stays
    null and does not count as a page, and a page containing only boilerplate becomes empty. Null and empty hosts are
    treated as one site. Texts of any length are processed in full in linear time, and empty input produces an empty
    result.
    """
    text = F.col("row.text")
    host = F.coalesce(F.col(site).cast("string"), F.lit(""))
    keyed_docs = docs.select(F.struct("*").alias("row"), host.alias("site"))
    keyed_docs = keyed_docs.withColumn(
        "page",
        F.struct(
            F.xxhash64("site").alias("site"), F.unhex(F.md5(text)).alias("digest")
        ),
    )

    def build_line_entry(line: Column) -> Column:
        line_hash = F.when(line != "", F.xxhash64("site", line))
        return F.struct(line_hash.alias("line"), F.octet_length(line).alias("size"))

    trimmed_lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    page_lines = keyed_docs.filter(text.isNotNull()).select(
        "page", F.transform(trimmed_lines, build_line_entry).alias("lines")
    )
    page_size = F.aggregate(
        "lines.size", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    pages = stage(
        page_lines.distinct().withColumns(
            {"site": F.col("page.site"), "page_size": page_size}
        )
    ).rows

    boilerplate = stage(_find_frequent_lines(pages, max_ratio, min_pages)).rows
    redundant_pages = stage(
        _find_redundant_pages(pages, boilerplate, near_dup_threshold)
    )
    if redundant_pages.count:
        boilerplate = _find_frequent_lines(
            pages.join(redundant_pages.rows, "page", "anti"), max_ratio, min_pages
        )
    positions = (
        _find_line_positions(pages, boilerplate)
        .groupBy("page")
        .agg(F.collect_list("position").alias("dropped"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    # Wrap the split in a one-element array so it is evaluated once per document rather than once per line.
    cleaned_text = F.nvl2(
        "dropped",
        F.get(F.transform(F.array(F.split(text, "\n")), join_remaining_lines), 0),
        text,
    )
    updated_row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("lines_dropped", F.zeroifnull(F.array_size("dropped")))
    )
    docs_with_positions = join_lookup_adaptive(
        keyed_docs, positions, "page", spread_by="row.doc_id"
    )
    return docs_with_positions.select(F.inline(F.array(updated_row)))


def find_exact_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the exact duplicate to keep: the one with the largest ID, assumed to be the newest."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    dedup_results = exact_duplicates(docs, keep="largest")
    if output_dir:
        dedup_results.write.parquet(f"{output_dir}/exact_duplicates.parquet")
    return dedup_results


def remove_site_boilerplate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove from each document the lines that appear on more than 1% of its source's pages.

    A line must also appear on at least five pages, or on at least two pages and more than half of the source's pages.
    Near-duplicate pages count once.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    cleaned_docs = drop_boilerplate_lines(docs).select(
        "doc_id", "source", "text", "lines_dropped"
    )
    if output_dir:
        cleaned_docs.write.parquet(
            f"{output_dir}/documents_without_boilerplate.parquet"
        )
    return cleaned_docs


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

WITHOUT_BOILERPLATE_SQL = """
WITH pages AS (
    SELECT DISTINCT coalesce(source, '') AS site, text FROM documents WHERE text IS NOT NULL
), page_lines AS (
    SELECT site, text, trim(unnest(lines), ' ' || chr(9) || chr(13)) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM pages)
), frequent AS (
    SELECT site, line, true AS is_frequent
    FROM page_lines JOIN (SELECT site, count(*) AS site_pages FROM pages GROUP BY site) USING (site)
    WHERE line <> ''
    GROUP BY site, line, site_pages
    HAVING count(DISTINCT text) / site_pages > 0.01
       AND (count(DISTINCT text) >= 5 OR count(DISTINCT text) >= 2 AND count(DISTINCT text) / site_pages > 0.5)
), copies AS (
    SELECT site, text, first(line ORDER BY strlen(line) DESC, position) FILTER (is_frequent) AS article
    FROM page_lines LEFT JOIN frequent USING (site, line)
    GROUP BY site, text
    HAVING sum(strlen(line)) FILTER (is_frequent) / sum(strlen(line)) > 0.8
), counted AS (
    FROM pages EXCEPT
    (SELECT site, text FROM copies QUALIFY row_number() OVER (PARTITION BY site, article ORDER BY md5(text)) > 1)
), boilerplate AS (
    SELECT site, line
    FROM (SELECT DISTINCT site, text, line FROM page_lines SEMI JOIN counted USING (site, text))
    JOIN (SELECT site, count(*) AS site_pages FROM counted GROUP BY site) USING (site)
    WHERE line <> ''
    GROUP BY site, line, site_pages
    HAVING count(*) / site_pages > 0.01 AND (count(*) >= 5 OR count(*) >= 2 AND count(*) / site_pages > 0.5)
), judged AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS lines, coalesce(common, []) AS common
    FROM documents LEFT JOIN (SELECT site, list(line) AS common FROM boilerplate GROUP BY site)
        ON site = coalesce(source, '')
), cleaned AS (
    SELECT *, list_filter(lines, lambda line: NOT list_contains(common, trim(line, ' ' || chr(9) || chr(13)))) AS kept
    FROM judged
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
       CAST(coalesce(len(lines) - len(kept), 0) AS INTEGER) AS lines_dropped
FROM cleaned
"""
