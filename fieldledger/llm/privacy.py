"""Detect and redact PII, and the terms that disclose it, using only built-in Spark functions.

Regexes detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. Masking them is
not enough if another term, such as a rare surname, still identifies one of them. Following Sánchez and Batet's
C-sanitized model, a term's disclosure of an entity is their pointwise mutual information in the corpus divided by the
entity's information content. It is 0 for unrelated terms and 1 for a term that occurs only with that entity.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.lookup import (
    join_lookup,
    join_lookup_adaptive,
    stage_and_check_broadcast,
)
from fieldledger.operators.staging import stage

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and avoid deep
# recursion on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPAN_KINDS = [*PII_PATTERNS, "term"]
# A term is a run of letters or a run of digits.
TERM_PATTERN = r"[\p{L}\p{M}]+|\p{N}+"
# Number of leading characters kept when a term is generalised.
STEM_LENGTH = 3
# People have several addresses and are also mentioned without them, so a name rarely discloses one entity fully. This
# threshold flags a term if half of its documents contain an entity with a document frequency below 1/32, or a third
# contain one with a document frequency below 1/243.
MAX_DISCLOSURE = 0.8
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise recompute it per element inside a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's cumulative sum or maximum with a Hillis-Steele scan, as appending to arrays is quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(x, F.get(acc, i - stride))
            ).otherwise(x),
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, scan_step)


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets, or null if there are none."""

    def add_offsets(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            F.transform(
                matches, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
            ),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.get(matches, i).alias("value"),
                (end - F.length(F.get(matches, i))).alias("start"),
                end.alias("end"),
            ),
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            _evaluate_once(
                F.split(text, pattern), lambda gaps: add_offsets(matches, gaps)
            ),
        ),
    )


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        luhn_sum = F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )
        return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0)
    return F.lit(True)


def _extract_entities(text: Column) -> Column:
    """Return the valid matches of every PII pattern, each tagged with its `kind`."""

    def extract_kind(kind: str) -> Column:
        valid_matches = F.filter(
            _find_matches(text, PII_PATTERNS[kind]),
            lambda match: _is_valid(kind, match.value),
        )
        return F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(kind))
        )

    # Most texts lack the character that a pattern requires, and checking for it is much cheaper than the full regex.
    matches_by_kind = F.array(
        F.when(text.contains("@"), extract_kind("email")),
        F.when(
            text.rlike("[0-9]"),
            F.flatten(
                F.array_compact(F.array(extract_kind("ip"), extract_kind("card")))
            ),
        ),
        F.when(text.contains("+"), extract_kind("phone")),
    )
    return F.flatten(F.array_compact(matches_by_kind))


def _extract_mentions(text: Column, context_terms: int) -> Column:
    """Return each normalised `entity` with its `nearby` terms: its own plus `context_terms` on either side."""

    def count_leading(
        term_matches: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        """Count the leading terms that satisfy `predicate` by binary search. A scan per entity would be quadratic."""
        return F.aggregate(
            F.lit([1 << power for power in reversed(range(31))]),
            F.lit(0),
            lambda acc, stride: F.when(
                predicate(F.get(term_matches, acc + stride - 1)), acc + stride
            ).otherwise(acc),
        )

    def build_mention(match: Column, terms: Column, term_matches: Column) -> Column:
        start = F.greatest(
            count_leading(term_matches, lambda term: term.end <= match.start)
            - context_terms,
            F.lit(0),
        )
        end = (
            count_leading(term_matches, lambda term: term.start < match.end)
            + context_terms
        )
        digits = F.when(
            match.kind.isin("card", "phone"),
            F.regexp_replace(match.value, "[^0-9]", ""),
        )
        return F.struct(
            F.coalesce(digits, F.lower(match.value)).alias("entity"),
            F.slice(terms, start + 1, end - start).alias("nearby"),
        )

    return _evaluate_once(
        F.struct(
            _extract_terms(text).alias("terms"),
            _find_matches(text, TERM_PATTERN).alias("places"),
        ),
        lambda parsed: F.transform(
            _extract_entities(text),
            lambda match: build_mention(match, parsed.terms, parsed.places),
        ),
    )


def find_disclosing_terms(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    context_terms: int = 5,
    min_texts: int = 1,
) -> DataFrame:
    """Return `term`, `disclosure` and `replacement` for terms that disclose an entity by at least `max_disclosure`.

    A term co-occurs with an entity in every document that contains both, at any distance. The pair must co-occur in at
    least `min_texts` distinct texts. The default of 1 is conservative: a surname that appears only once in the corpus,
    next to an address, does identify it. A single text is not enough evidence to flag all of its rare words, though, so
    in that case the term must be part of the entity or within `context_terms` terms of it.

    A term is generalised to its prefix if the prefix is frequent enough to stay below the threshold regardless of
    co-occurrence, and is removed otherwise. Counts are computed over all rows.
    """
    text = F.coalesce("text", F.lit(""))
    doc_count = docs.count()

    distinct_texts = stage(
        docs.filter(F.size(_extract_entities(text)) > 0)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select(
            F.xxhash64("text").alias("version"),
            "copies",
            F.array_distinct(_extract_terms(text)).alias("terms"),
            _extract_mentions(text, context_terms).alias("mentions"),
        )
    ).rows
    mentions = distinct_texts.select("version", "copies", F.inline("mentions"))
    # Entities that occur in the same texts have identical counts. They share a `text_set` fingerprint, so an address
    # directory and its revisions are joined to their terms once rather than once per address.
    entity_stats = (
        mentions.select("entity", "version", "copies")
        .distinct()
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_docs"),
            F.count("*").alias("entity_texts"),
            F.bit_xor("version").alias("text_set"),
        )
    )
    mentions = stage(
        join_lookup(mentions, entity_stats, "entity", spread_by="version")
    ).rows

    text_sets = (
        mentions.filter(F.col("entity_texts") > 1)
        .select("text_set", "entity_docs", "version")
        .distinct()
    )
    multi_text_pairs = (
        join_lookup(
            text_sets,
            distinct_texts.select("version", "copies", "terms"),
            "version",
            spread_by="text_set",
        )
        .select("text_set", "entity_docs", "copies", F.explode("terms").alias("term"))
        .groupBy("text_set", "entity_docs", "term")
        .agg(F.sum("copies").alias("shared_docs"), F.count("*").alias("shared_texts"))
        .filter(F.col("shared_texts") > 1)
        .drop("text_set")
    )
    single_text_pairs = mentions.select(
        "entity_docs",
        F.explode("nearby").alias("term"),
        F.col("copies").alias("shared_docs"),
        F.lit(1).alias("shared_texts"),
    )
    # Among entities with equal document frequency, disclosure is highest for the one with the most co-occurrences.
    # Keeping only that one leaves few rows even for the most frequent term, and prefers a pair's corpus-wide count to
    # its single-text count.
    cooccurrences = (
        multi_text_pairs.unionByName(single_text_pairs)
        .filter(F.col("shared_texts") >= min_texts)
        .groupBy("term", "entity_docs")
        .agg(F.max("shared_docs").alias("shared_docs"))
        .withColumn("stem", F.left("term", F.lit(STEM_LENGTH)))
    )

    term_doc_counts = stage(
        docs.select(F.explode(F.array_distinct(_extract_terms(text))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    ).rows
    # The document frequency of a stem's most frequent term is a lower bound on that of the stem.
    stem_doc_counts = term_doc_counts.groupBy(
        F.left("term", F.lit(STEM_LENGTH)).alias("stem")
    ).agg(F.max("term_docs").alias("stem_docs"))

    def compute_disclosure(shared_docs_col: str, doc_freq_col: str) -> Column:
        prior = F.col("entity_docs") / doc_count
        posterior = F.least(F.col(shared_docs_col) / F.col(doc_freq_col), F.lit(1.0))
        return F.try_divide(F.log(posterior / prior), F.log(1 / prior))

    disclosing_pairs = stage(
        cooccurrences.join(term_doc_counts, "term")
        .withColumn("disclosure", compute_disclosure("shared_docs", "term_docs"))
        .filter(F.col("disclosure") >= max_disclosure)
    ).rows
    stem_is_safe = (F.length("term") > STEM_LENGTH) & (
        compute_disclosure("entity_docs", "stem_docs") < max_disclosure
    )
    return (
        join_lookup(disclosing_pairs, stem_doc_counts, "stem", spread_by="term")
        .groupBy("term", "stem")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.bool_and(stem_is_safe).alias("generalise"),
        )
        .select(
            "term",
            "disclosure",
            F.when(F.col("generalise"), F.concat("stem", F.lit("*")))
            .otherwise("[REMOVED]")
            .alias("replacement"),
        )
    )


def _build_span(kind: Column, match: Column, replacement: Column) -> Column:
    """Build a span struct that sorts by start offset, then longest first, then entities before terms."""
    return F.struct(
        match.start.alias("start"),
        (match.start - match.end).alias("negative_length"),
        F.array_position(F.lit(SPAN_KINDS), kind).alias("kind_order"),
        kind.alias("kind"),
        match.end.alias("end"),
        replacement.alias("replacement"),
    )


def _with_coverage(spans: Column) -> Column:
    """Add `covered_to`, the maximum end offset of all preceding spans, to each of the sorted spans."""
    return _evaluate_once(
        _prefix_scan(F.transform(spans, lambda span: span.end), F.greatest),
        lambda ends: F.transform(
            spans,
            lambda span, i: span.withField(
                "covered_to", F.zeroifnull(F.get(ends, i - 1))
            ),
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Return the text with its spans replaced. Slicing it as UTF-32 gives constant-time access to code points."""

    def apply_replacements(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        outer_spans = F.filter(spans, lambda span: span.end > span.covered_to)
        segments = F.transform(
            outer_spans,
            lambda span: F.concat(
                slice_text(span.covered_to, span.start), span.replacement
            ),
        )
        last_end = F.array_max(F.transform(spans, lambda span: span.end))
        return F.concat(
            F.array_join(segments, ""), slice_text(last_end, F.length(text))
        )

    return F.when(
        F.size(spans) > 0, _evaluate_once(F.encode(text, "UTF-32"), apply_replacements)
    ).otherwise(text)


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    context_terms: int = 5,
    min_texts: int = 1,
) -> DataFrame:
    """Mask every entity, and generalise or remove disclosing terms throughout each document that contains an entity.

    Returns every input row with its `text` sanitised and a `spans` column, which overwrites any existing one. Each span
    has a `kind`, a `start` and an exclusive `end` in code points of the original text, and its `replacement`. Spans
    are ordered by start. Entities of different kinds may overlap; all are listed, and their union is masked. A term
    inside an entity is not listed. See `find_disclosing_terms` for how terms are selected.

    Texts without an entity, including null and empty ones, are unchanged and have no spans. Texts are searched in full
    regardless of length. Duplicate rows count as separate documents but as one distinct text, and are sanitised
    identically. IDs may be null. Empty input gives an empty result.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key")
    )
    text = F.col("row.text")

    disclosing_terms = find_disclosing_terms(
        docs, max_disclosure, context_terms, min_texts
    ).select("term", "replacement")
    docs_with_entities = keyed_docs.filter(F.size(_extract_entities(text)) > 0)
    doc_terms = docs_with_entities.select(
        "key", F.explode(F.array_distinct(_extract_terms(text))).alias("term")
    )
    replacements, can_broadcast = stage_and_check_broadcast(
        join_lookup_adaptive(
            doc_terms, disclosing_terms, "term", spread_by="key", how="inner"
        )
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
                "replacements"
            )
        )
    )
    keyed_docs = keyed_docs.join(
        F.broadcast(replacements) if can_broadcast else replacements, "key", "left"
    )

    entity_spans = F.transform(
        _extract_entities(text),
        lambda match: _build_span(
            match.kind, match, F.format_string("[%s]", F.upper(match.kind))
        ),
    )
    candidate_spans = F.transform(
        F.when(F.isnotnull("replacements"), _find_matches(text, TERM_PATTERN)),
        lambda match: _build_span(
            F.lit("term"), match, F.try_element_at("replacements", F.lower(match.value))
        ),
    )
    term_spans = F.filter(candidate_spans, lambda span: span.replacement.isNotNull())
    sorted_spans = F.sort_array(
        F.flatten(F.array_compact(F.array(entity_spans, term_spans)))
    )
    # Exploding a single-element array evaluates the spans once, even if Spark collapses the downstream projections.
    docs_with_spans = keyed_docs.select(
        "row",
        F.explode(F.array(_evaluate_once(sorted_spans, _with_coverage))).alias("spans"),
    )

    output_spans = F.transform(
        F.filter(
            "spans", lambda span: (span.kind != "term") | (span.end > span.covered_to)
        ),
        lambda span: F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        ),
    )
    columns = {
        "spans" if name.lower() == "spans" else name: F.col("row")[name]
        for name in docs.columns
    }
    columns |= {"text": _replace_spans(text, F.col("spans")), "spans": output_spans}
    return docs_with_spans.select(
        *(column.alias(name) for name, column in columns.items())
    )


def report_personal_data(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the offsets of PII and disclosing terms in each document, without including the matched text.

    If `output_dir` is set, the sanitised documents and the report are written there.
    """
    sanitised = sanitise(spark.read.parquet(f"{input_dir}/documents.parquet"))
    if output_dir:
        sanitised.write.parquet(f"{output_dir}/sanitised_documents.parquet")
        sanitised = spark.read.parquet(f"{output_dir}/sanitised_documents.parquet")

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    spans_by_kind = sanitised.select(
        "doc_id", *(format_spans(kind).alias(kind) for kind in SPAN_KINDS)
    )
    report = spans_by_kind.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PII_PATTERNS),
        F.sha2(F.array_join(F.concat(*PII_PATTERNS), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*SPAN_KINDS), ",").alias("spans"),
        F.size("term").cast("long").alias("n_term"),
    )
    if output_dir:
        report.write.parquet(f"{output_dir}/personal_data.parquet")
    return report
