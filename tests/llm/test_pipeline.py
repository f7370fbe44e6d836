"""Tests for the corpus pipeline. The toxic terms and the email address in the test documents are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldledger.llm.packing import default_tokenizer_file
from fieldledger.operators.staging import stage
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows


@pytest.fixture
def write_corpus(spark, documents, tmp_path):
    def write(rows: list[tuple], labels: list[tuple]) -> str:
        sources = [None if doc_id == 1 else "site" for doc_id, _ in rows]
        docs_df = documents(
            rows, lang=[None] * len(rows), source=sources, spans=sources, score=sources
        )
        docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_applies_to_previous_stage_output(
    spark, prose, write_corpus, output
):
    toxic_texts = {
        doc_id: f"{prose(20)} grobnix snarkwit pludge {prose(20)}"
        for doc_id in range(200, 240)
    }
    clean_texts = {doc_id: prose(40) for doc_id in range(10, 110)}
    original, long_text = prose(300), prose(20_000)
    edge_case_rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    duplicate_and_pii_rows = [
        (4, original),
        (5, original),
        (6, f"{original} more"),
        (7, "ka mail@example.org ka"),
    ]
    rows_with_footer = [
        (doc_id, f"{text}\nAll rights reserved") for doc_id, text in clean_texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in toxic_texts))
        for doc_id in [*clean_texts, *toxic_texts]
        if doc_id != 239
    ]
    sequences_df = corpus_pipeline.run(
        spark,
        write_corpus(
            [
                *edge_case_rows,
                *duplicate_and_pii_rows,
                *rows_with_footer,
                *toxic_texts.items(),
            ],
            labels,
        ),
        output,
    )

    expected = [
        *edge_case_rows,
        (4, original),
        (7, "ka [EMAIL] ka"),
        *clean_texts.items(),
    ]
    sanitised_df = spark.read.parquet(f"{output}/personal_data.parquet")
    assert sorted(
        collect_sorted_rows(sanitised_df, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{output}/{name}.parquet")
        assert stage_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert stage_df.filter(~F.equal_null("n_chars", F.length("text"))).isEmpty()

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected_ids = [
        token
        for _, text in expected
        for token in [*tokenizer.encode(text or "").ids, 0]
    ]
    packed_ids = [
        np.frombuffer(row.input_ids, "<u2")[: row.n_tokens]
        for row in sequences_df.collect()
    ]
    assert sorted(np.concatenate(packed_ids).tolist()) == sorted(expected_ids)


def test_deduplication_keeps_one_intact_copy_of_a_repeated_article(
    spark, prose, write_corpus
):
    article = "\n".join(prose(40) for _ in range(30))
    bodies = [f"{article}\nviews: {n}" if n < 5 else prose(40) for n in range(100)]
    data_dir = write_corpus(
        [(n + 10, f"{body}\nAll rights reserved") for n, body in enumerate(bodies)], []
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name in ("line_dedup", "near_duplicates"):
        docs_df = stage(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
        ).rows
    assert collect_sorted_rows(docs_df, "text") == sorted([bodies[0], *bodies[5:]])


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_preserves_clean_edge_case_rows(
    spark, prose, write_corpus, name, apply
):
    rows = [
        (0, None),
        (1, ""),
        (2, prose(20_000)),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "\n \n"),
    ]
    data_dir = write_corpus(rows, [(2, 0), (None, 1), (3, None)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = apply(spark, docs_df, data_dir)
    if name == "packing":
        tokenizer = Tokenizer.from_file(default_tokenizer_file())
        assert sum(collect_sorted_rows(result_df, "n_tokens")) == sum(
            len(tokenizer.encode(text or "")) + 1 for _, text in rows
        )
    else:
        assert_same_rows(result_df, docs_df.select(corpus_pipeline.DOCUMENT_COLUMNS))


def test_empty_corpus_returns_no_rows(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [])).collect() == []
