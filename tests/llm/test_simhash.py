import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from fieldledger.llm import simhash
from fieldledger.operators import lookup
from fieldledger.operators.components import connected_components
from tests.building import collect_sorted_rows


def reference_fingerprint(text: str | None, shingle_size: int) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_flips_within_radius(radius):
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for parent_mask in (0, masks[0]):
        refined_masks = np.array(
            simhash.covering_masks(radius, parent_mask), np.int64
        ).view(np.uint64)
        flips_outside_parent = flips[flips & np.uint64(parent_mask % 2**64) == 0]
        assert (flips_outside_parent[:, None] & refined_masks == 0).any(axis=1).all()


@pytest.mark.parametrize(
    ("crowded", "broadcast_bytes"), [(2048, 2**26), (32, 2**26), (32, -1)]
)
def test_clustered_fingerprint_components_match_brute_force(
    spark, monkeypatch, crowded, broadcast_bytes
):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def flip_random_bits(centre: int, num_flips: int, bit_positions: range) -> int:
        return (
            centre ^ sum(1 << bit for bit in rng.sample(bit_positions, num_flips))
        ) - 2**63

    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        flip_random_bits(centre, rng.randint(0, 5), range(64))
        for centre in centres
        for _ in range(12)
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 12), range(3, 64, 3))
        for _ in range(900)
    }
    fingerprints = sorted(fingerprints)

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    fingerprints_df = small_batch_session.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = dict(
        connected_components(simhash.find_hamming_edges(fingerprints_df, 4)).collect()
    )
    assert [actual.get(value, value) for value in fingerprints] == [
        fingerprints[root] for root in brute_force_components(fingerprints, 4)
    ]


def test_handles_edge_case_texts_and_null_or_duplicate_ids(documents, prose):
    long_text = prose(70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É",
        "é",
        "a\x0bb\x0cC\rd e",
        "a\xa0b",
        "a b",
    ]
    texts += [long_text, f"{long_text} x"]
    docs_df = documents(
        [*enumerate(texts), (4, "one"), (None, "ONE"), (None, "alone"), (3, "É")],
        mask=["x"] * 16,
    )
    result_df = simhash.simhash_components(docs_df, words=4)

    fingerprints = [reference_fingerprint(text, 4) for text in texts]
    expected = list(
        zip(
            range(12),
            (f"{value:016x}" for value in fingerprints),
            brute_force_components(fingerprints, 4),
            strict=True,
        )
    )
    assert [component_id for *_, component_id in expected] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
    ]
    expected[5] = (5, expected[5][1], 3)
    expected += [expected[4], (None, *expected[4][1:]), (3, *expected[5][1:])]
    expected.append((None, f"{reference_fingerprint('alone', 4):016x}", None))
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(documents):
    assert simhash.simhash_components(documents([])).collect() == []


def test_job_matches_brute_force(spark, sample_data):
    docs = (
        pq.read_table(sample_data / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    fingerprints = [reference_fingerprint(text, 4) for text in docs["text"]]
    component_ids = [
        docs["doc_id"][root] for root in brute_force_components(fingerprints, 4)
    ]
    result_df = simhash.group_by_simhash(spark, str(sample_data / "sf0.01"))
    expected = zip(
        docs["doc_id"],
        (f"{value:016x}" for value in fingerprints),
        component_ids,
        strict=True,
    )
    assert collect_sorted_rows(result_df, *result_df.columns) == list(expected) and len(
        set(component_ids)
    ) < len(set(fingerprints))
