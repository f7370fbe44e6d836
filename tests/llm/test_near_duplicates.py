import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from fieldledger.llm import near_duplicates
from fieldledger.llm.near_duplicates import group_near_duplicates, jaccard_components


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> set[tuple[int, int, int, int]]:
    """Return (doc id, shingle count, component id, link count) tuples from an all-pairs Jaccard comparison."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(1, len(tokens) - shingle_size + 1))
            }
            if tokens
            else set()
        )
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    min_similarity = Fraction(threshold)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if components[left] != components[right]:
                new_root, old_root = sorted([components[left], components[right]])
                components = {
                    doc_id: new_root if root == old_root else root
                    for doc_id, root in components.items()
                }
    return {
        (doc_id, len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


@pytest.fixture
def corpus(prose) -> dict[int, str | None]:
    """Build near-duplicates around the threshold, a chain of edits, texts sharing a passage, unrelated texts and edge cases."""
    rng = random.Random(3)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = prose(1)
        return " ".join(words)

    base_text = prose(120)
    edit_chain = [prose(100)]
    shared_passage = prose(60)
    for _ in range(40):
        edit_chain.append(
            replace_random_words(edit_chain[-1], rng.choice([1, 1, 1, 3]))
        )
    texts = [
        replace_random_words(base_text, rng.randrange(7)) for _ in range(120)
    ] + edit_chain
    texts += [f"{shared_passage} {prose(rng.randrange(1, 14))}" for _ in range(40)] + [
        prose(40) for _ in range(30)
    ]
    long_text = prose(20_000)
    texts += [
        long_text,
        f"{long_text} tail",
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE\n",
        "one two",
        "É",
        "é",
        "a a a a a a",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("words", "threshold", "count_links"), [(3, "0.9", False), (5, "0.8", True)]
)
def test_components_match_brute_force(
    documents, corpus, monkeypatch, words, threshold, count_links
):
    monkeypatch.setattr(near_duplicates, "LEAF_PAIRS", 200)
    monkeypatch.setattr(near_duplicates, "TILE_WEIGHT", 10_000)
    actual = jaccard_components(
        documents(list(corpus.items())), words, float(threshold), count_links
    ).collect()
    expected = {
        row[: 3 + count_links]
        for row in brute_force_components(corpus, words, threshold)
    }
    assert len(actual) == len(corpus)
    assert {tuple(row) for row in actual} == expected


def test_regions_are_split_recursively_at_default_settings(
    documents, prose, monkeypatch
):
    """Texts are sliding windows with a one-word stride. Distant texts still overlap, and a gap splits them into two components."""
    levels = []
    original_measure = near_duplicates._measure
    monkeypatch.setattr(
        near_duplicates,
        "_measure",
        lambda *args: levels.append(args[-1]) or original_measure(*args),
    )
    words = prose(1500).split()
    texts = {
        start: " ".join(words[start : start + 1000])
        for start in range(500)
        if not 200 <= start < 320
    }
    actual = jaccard_components(documents(list(texts.items()))).collect()
    assert {tuple(row) for row in actual} == {
        row[:3] for row in brute_force_components(texts, 5, "0.8")
    }
    assert {row.component_id for row in actual} == {0, 320}
    assert max(levels) >= 1


def test_handles_ties_duplicate_ids_and_column_name_collisions(documents):
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (1, ten_words),
        (2, ten_words[:-2]),
        (3, ten_words[:-4] + " x"),
        (4, "z"),
        (4, "x y"),
        (5, "y x"),
        (None, ten_words),
    ]
    docs_df = documents(rows, size=["x"] * len(rows), digest=[None] * len(rows))
    actual = jaccard_components(
        docs_df, words=1, threshold=0.9, count_links=True
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 9, 3, 0),
        (4, 2, 4, 1),
        (5, 2, 4, 1),
    ]


def test_empty_input_returns_no_rows(documents):
    assert jaccard_components(documents([])).collect() == []


def test_job_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {row[:3] for row in brute_force_components(texts, 3, "0.9")}
    assert set(map(tuple, group_near_duplicates(spark, data_dir).collect())) == expected
