"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. Toxic documents are filtered first so they do not affect later counts.
Boilerplate is removed before near-duplicate detection because it inflates the similarity of distinct pages. PII masking
is the last stage to modify text, so duplicates cannot evade detection just because they contain a different address.

Every stage handles null, empty and very long texts, duplicate rows and empty input. Columns outside the document
schema are dropped.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.dedup import drop_boilerplate_lines
from fieldledger.llm.near_duplicates import jaccard_components
from fieldledger.llm.packing import (
    assemble_sequences,
    default_tokenizer_file,
    pack,
    tokenize,
)
from fieldledger.llm.privacy import sanitise
from fieldledger.llm.toxicity import is_held_out, toxicity_score, train_toxicity_model
from fieldledger.operators.lookup import stage_and_check_broadcast
from fieldledger.session import build_session, new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity_model(docs, labels_df.filter(~is_held_out(F.col("doc_id"))))
    return docs.select(DOCUMENT_COLUMNS).filter(
        toxicity_score(F.col("text"), model) < 0.5
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear on more than 1% of a source's pages. All documents are kept, even if left empty.

    A line must also appear on at least five pages, or on at least two pages that form a majority of the source's pages.
    """
    cleaned_df = drop_boilerplate_lines(docs.select(DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity, keeping the smallest id in each connected component.

    Similarity is computed over five-word shingles with a threshold of 0.8. Documents with no words or a null id never
    match and are kept. Rows with the same id are kept or dropped together.
    """
    components_df = jaccard_components(docs, words=5, threshold=0.8)
    duplicates_df, can_broadcast = stage_and_check_broadcast(
        components_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.select(DOCUMENT_COLUMNS).join(
        F.broadcast(duplicates_df) if can_broadcast else duplicates_df,
        "doc_id",
        "left_anti",
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII: addresses, numbers and the words that reveal them. All documents are kept."""
    sanitised_df = sanitise(docs.select(DOCUMENT_COLUMNS))
    return sanitised_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 1,024-token sequence. A null or empty text becomes a single end-of-document token."""
    return assemble_sequences(pack(tokenize(docs, default_tokenizer_file())))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet and reading it back for the next stage.

    Output is written to `output_dir` if given, otherwise to a new directory under `spark.checkpoint.dir`.
    """
    output_root = output_dir or new_scratch_path(spark)
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, df, sf_dir).write.parquet(f"{output_root}/{stage_name}.parquet")
        df = spark.read.parquet(f"{output_root}/{stage_name}.parquet")
    return df


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
