import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldledger.llm.packing import (
    _best_patterns,
    assemble_sequences,
    pack,
    pack_documents,
    round_patterns,
    solve_cutting_stock,
    tokenize,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "  leading,  double \n\n and trailing  ",
    "it's they'll  's  x  \u0085 é é　 日本 🙂 \x1c y\x00 z",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>  c",
    "x" * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def reference_token_ids(text: str | None, tokenizer: Tokenizer) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_and_get_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Check that sequence ids are consecutive and pieces are contiguous and within capacity; return each sequence's token count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in map(sorted, sequences.values()):
        ends = list(accumulate(length for _, length in spans))
        assert [offset for offset, _ in spans] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(documents, prose, tokenizer_dir, name):
    texts = [*EDGE_CASE_TEXTS, prose(20_000), *(prose(30) for _ in range(20))]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    actual = tokenize(documents(texts, 2), f"{tokenizer_dir}/{name}").collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u2").tolist() for row in actual} == {
        doc_id: reference_token_ids(text, tokenizer)
        for doc_id, text in enumerate(texts)
    }


def test_pricing_finds_highest_value_patterns():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.11, 0.24, 0.30, 0.55])
    candidates = [
        list(candidate)
        for count in range(1, 8)
        for candidate in combinations_with_replacement(range(4), count)
    ]
    feasible = [candidate for candidate in candidates if lengths[candidate].sum() <= 23]
    for pattern in _best_patterns(lengths, prices, 23):
        assert lengths[pattern].sum() <= 23
        assert prices[pattern].sum() == pytest.approx(
            max(prices[c].sum() for c in feasible if pattern[0] in c)
        )


def test_cutting_stock_lp_reaches_known_optimum():
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    solution = solve_cutting_stock(demand, 100, cut_cost=5)
    assert sum(solution.values()) == pytest.approx(452.25, abs=1e-3)
    pattern_counts, residual = round_patterns(demand, solution)
    assert (
        sum(
            (Counter(pattern * count) for pattern, count in pattern_counts.items()),
            residual,
        )
        == demand
    )
    assert residual.total() < 8


def test_documents_round_trip_through_packed_sequences(
    documents, prose, tokenizer_file
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(3000), *(prose(3 + i % 40) for i in range(200))]
        ),
        (None, "no id"),
    ]
    rows += [(7000, "twice the same")] * 2
    tokens_df = tokenize(
        documents(rows, length=["x"] * len(rows), ids=[None] * len(rows)),
        tokenizer_file,
    )
    pieces_df = pack(tokens_df, capacity=64)
    sequence_lengths = check_and_get_sequence_lengths(pieces_df.collect(), 64)
    assert sum(sequence_lengths) > 0.97 * 64 * len(sequence_lengths)
    assert Counter(map(str, pieces_df.collect())) == Counter(
        map(str, pack(tokens_df.repartition(7), 64).collect())
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    actual = Counter()
    for sequence in assemble_sequences(pieces_df, 64, pad_id=300).collect():
        ids = iter(np.frombuffer(sequence.input_ids, "<u2").tolist())
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths, strict=True
        ):
            actual.update(
                (doc_id, start + offset, next(ids)) for offset in range(length)
            )
        assert list(ids) == [300] * (64 - sequence.n_tokens)
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(reference_token_ids(text, tokenizer))
    ]
    assert actual == Counter(expected)


def test_pieces_that_fit_no_pattern_are_split_instead_of_padded(
    documents, tokenizer_file
):
    pieces = pack(
        tokenize(documents([" the" * 39] * 80), tokenizer_file), capacity=64
    ).collect()
    assert check_and_get_sequence_lengths(pieces, 64) == [64] * 50


def test_pieces_that_fit_a_pattern_are_not_split(documents, tokenizer_file):
    pieces = pack(
        tokenize(
            documents([" the" * 39, " the" * 11, " the" * 11] * 30), tokenizer_file
        ),
        64,
    ).collect()
    assert len(pieces) == 90 and check_and_get_sequence_lengths(pieces, 64) == [64] * 30


def test_stalled_solver_terminates_and_logs_optimality_gap(caplog):
    demand = {length: 1 + 9000 // (length + 40) for length in range(1, 1024)} | {
        330: 40_000
    }
    with caplog.at_level("INFO"):
        pattern_counts, residual = round_patterns(
            demand, solve_cutting_stock(demand, 1024, 0.02)
        )
    assert sum(sum(pattern) * count for pattern, count in pattern_counts.items()) + sum(
        residual.elements()
    ) == sum(length * num_pieces for length, num_pieces in demand.items())
    assert float(re.search(r"([0-9.]+)%", caplog.text)[1]) < 2


def test_empty_input_returns_no_rows(documents, tokenizer_file):
    assert (
        assemble_sequences(pack(tokenize(documents([]), tokenizer_file))).collect()
        == []
    )


def test_job_on_sample_data(spark, sample_data, tokenizer_file, output):
    data_dir = str(sample_data / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ids_by_doc = {
        doc.doc_id: np.array(reference_token_ids(doc.text, tokenizer), "<u4")
        for doc in docs
    }
    index = pack_documents(spark, data_dir, output).collect()
    sequence_lengths = check_and_get_sequence_lengths(index, 1024)
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in index
    )
    assert spark.read.parquet(f"{output}/sequences.parquet").count() == len(
        sequence_lengths
    )
