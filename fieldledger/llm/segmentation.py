"""Sample distinct SentencePiece segmentations of full texts, and decode them back to text.

The segmentations of a text form a lattice, and a segmentation's probability is proportional to the product of its
pieces' probabilities. Adding Gumbel noise to every segmentation's log probability and taking the top k samples k of
them without replacement (Kool, van Hoof and Welling). An A* search finds them without enumerating the rest: the best
perturbed score below a partial path is itself a Gumbel variable, so it is sampled directly and is an exact heuristic.

Pieces never cross word boundaries. Each task therefore builds one small lattice per distinct word in a batch, and
completes the paths of all documents in the batch together.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldledger.llm.texts import (
    to_binary_array,
    split_into_chunks,
    flatten_to_bytes,
    row_ranges,
)

_BATCH_BYTES = 2 << 20
_SPACE = ord(" ")
# Terminal node shared by all words.
_END = 0


@dataclass(frozen=True)
class Vocabulary:
    """Bytes and log probability of each piece ID, plus a trie that maps `state * 256 + byte` to the next state."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    trie: dict[int, int]
    piece_at_state: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model, which must have byte fallback and no pieces that cross word boundaries.

    A unigram model's scores are log probabilities. A BPE model only has ranks, so probabilities follow Zipf's law.
    """
    model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    ids = np.arange(model.get_piece_size())
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError("Without byte fallback, texts could not be decoded again")

    piece_bytes = [b""] * len(ids)
    trie = {}
    terminals = {}
    for byte, piece in enumerate(byte_ids):
        piece_bytes[piece] = bytes([byte])
    for piece in ids.tolist():
        if (
            model.is_control(piece)
            or model.is_unknown(piece)
            or model.is_unused(piece)
            or model.is_byte(piece)
        ):
            continue
        piece_bytes[piece], state = (
            model.id_to_piece(piece).replace("▁", " ").encode(),
            0,
        )
        if b" " in piece_bytes[piece].lstrip(b" "):
            raise ValueError("Pieces that span words are not supported")
        for byte in piece_bytes[piece]:
            state = trie.setdefault(state * 256 + byte, len(trie) + 1)
        terminals[state] = piece
    piece_at_state = np.full(len(trie) + 1, -1, np.int32)
    piece_at_state[list(terminals)] = list(terminals.values())

    scores = np.array([model.get_score(piece) for piece in ids.tolist()])
    if np.array_equal(scores, scores.round()):
        ranks = np.maximum(ids - min(terminals.values()) + 1, 1)
        scores = -np.log(ranks) - np.log((1 / ranks[list(terminals.values())]).sum())
    scores[byte_ids] = scores[list(terminals.values())].min()
    return Vocabulary(piece_bytes, scores, byte_ids, trie, piece_at_state)


class _Lattice:
    """Segmentation lattice for a set of words. Nodes are byte positions, and edges are the pieces that start there.

    The edges of node `n` run from `first_edge[n]` up to `first_edge[n + 1]`. `log_chance` is the log probability of
    taking an edge from its source node, marginalised over all completions of the word.
    """

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, trie: np.ndarray, alpha: float
    ) -> None:
        data, offsets = flatten_to_bytes(words)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        max_word_length = int(remaining.max(initial=0))

        # Number nodes by distance from the end of the word, so each distance maps to a contiguous range of edges.
        order = np.argsort(
            remaining.astype(np.min_scalar_type(max_word_length)), kind="stable"
        )
        node_ids = np.empty(len(data), np.int32)
        node_ids[order] = np.arange(1, len(data) + 1)
        self.word_starts = node_ids[offsets[:-1]]

        layers = []
        degree = np.zeros(len(data) + 1, np.int32)
        positions = order
        state = np.zeros(len(data), np.int32)
        remaining = remaining[order]
        nodes = np.arange(1, len(data) + 1)
        bytes_left = remaining
        for length in count(1):
            state = trie[state * 256 + data[positions + (length - 1)]]
            piece = vocabulary.piece_at_state[state]
            matched = np.flatnonzero(piece >= 0)
            layers.append((length, nodes[matched], piece[matched]))
            degree[nodes[matched]] += 1
            active = np.flatnonzero((state > 0) & (bytes_left > length))
            if not len(active):
                break
            positions = positions[active]
            state = state[active]
            nodes = nodes[active]
            bytes_left = bytes_left[active]
        fallback_nodes = np.flatnonzero(degree == 0)[1:]
        layers.append(
            (1, fallback_nodes, vocabulary.byte_ids[data[order[fallback_nodes - 1]]])
        )
        degree[fallback_nodes] = 1

        # Store the longest pieces first: they are the most likely, so most draws stop at the first edge.
        self.first_edge = np.concatenate([[0], np.cumsum(degree)])
        self.piece, self.target = np.empty((2, self.first_edge[-1]), np.int32)
        self.length = np.empty(self.first_edge[-1], np.uint8)
        next_edge = self.first_edge[:-1].copy()
        for length, nodes, pieces in reversed(layers):
            edges = next_edge[nodes]
            has_suffix = remaining[nodes - 1] > length
            next_edge[nodes] += 1
            self.piece[edges], self.length[edges] = pieces, length
            self.target[edges] = np.where(
                has_suffix, node_ids.take(order[nodes - 1] + length, mode="clip"), _END
            )

        self.log_chance = alpha * vocabulary.log_probabilities[self.piece]
        log_total = np.zeros(len(data) + 1)
        for start, end in pairwise(
            np.searchsorted(remaining, np.arange(1, max_word_length + 2)) + 1
        ):
            edges = slice(self.first_edge[start], self.first_edge[end])
            edge_offsets = self.first_edge[start:end] - edges.start
            scores = self.log_chance[edges] + log_total[self.target[edges]]
            max_scores = np.maximum.reduceat(scores, edge_offsets)
            scores -= np.repeat(max_scores, degree[start:end])
            log_sum = np.log(np.add.reduceat(np.exp(scores), edge_offsets))
            log_total[start:end] = max_scores + log_sum
            self.log_chance[edges] = scores - np.repeat(log_sum, degree[start:end])
        self._chance = np.exp(self.log_chance)
        self._chance[self.first_edge[2:] - 1] = np.inf

    def walk(
        self, nodes: np.ndarray, positions: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its word. Return batch byte positions and edges, in order."""
        sampled_edges = np.full(len(draws), -1, np.int32)
        while len(unfinished := np.flatnonzero(nodes != _END)):
            edges = self.first_edge[nodes[unfinished]]
            positions = positions[unfinished]
            residual = draws[positions] - self._chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            positions = positions + self.length[edges]
        positions = np.flatnonzero(sampled_edges >= 0)
        return positions, sampled_edges[positions]

    def edges_beside(self, used_edges: Sequence[int]) -> list[int]:
        """Return the other outgoing edges of the source node of `used_edges`."""
        node = np.searchsorted(self.first_edge, used_edges[0], side="right") - 1
        return [
            edge
            for edge in range(self.first_edge[node], self.first_edge[node + 1])
            if edge not in used_edges
        ]


class _AStarSearch:
    """A* search for one document. The frontier holds disjoint sets of paths, keyed by their best perturbed score."""

    def __init__(self, lattice: _Lattice, rng: np.random.Generator, k: int) -> None:
        self.lattice = lattice
        self.random = rng
        self.k = k
        self.paths: list[np.ndarray] = []
        self.log_probabilities: list[float] = []
        # Each entry represents the paths that follow an emitted path up to a step, then take none of the used edges.
        self.frontier: list[tuple[float, int, int, list[int]]] = []
        self.score = rng.gumbel()
        self.prefix = np.empty(0, np.int32)
        self.used = []

    def branch(self) -> np.ndarray:
        """Pop the highest-scoring set from the frontier and return the prefix of its best path."""
        negated_score, parent, step, used_edges = heapq.heappop(self.frontier)
        edges = self.lattice.edges_beside(used_edges)
        edge = edges[
            (
                self.lattice.log_chance[edges] + self.random.gumbel(size=len(edges))
            ).argmax()
        ]
        self.score, self.prefix, self.used = (
            -negated_score,
            np.append(self.paths[parent][:step], edge),
            used_edges,
        )
        return self.prefix

    def emit(self, suffix: np.ndarray) -> None:
        """Record the current set's best path and push its other paths to the frontier, split by divergence point."""
        path = np.concatenate([self.prefix, suffix])
        first_step = max(len(self.prefix) - 1, 0)
        edge_log_probs = self.lattice.log_chance[path]
        cumulative_log_probs = np.cumsum(edge_log_probs)
        self.paths.append(path)
        self.log_probabilities.append(cumulative_log_probs[-1] if len(path) else 0.0)

        branch_probs = -np.expm1(edge_log_probs[first_step:])
        if self.used:
            branch_probs[0] = np.exp(
                self.lattice.log_chance[
                    self.lattice.edges_beside([*self.used, path[first_step]])
                ]
            ).sum()
        steps = np.flatnonzero(branch_probs > 0)
        perturbed_scores = np.log(
            branch_probs[steps] / self.random.standard_exponential(len(steps))
        )
        perturbed_scores += (cumulative_log_probs - edge_log_probs)[first_step + steps]
        # The frontier needs at most one set per path still to be sampled, plus one for the inclusion threshold.
        num_branches = min(self.k + 1 - len(self.paths), len(steps))
        for i in (
            np.argpartition(-perturbed_scores, num_branches - 1)[:num_branches]
            if num_branches
            else []
        ):
            step = first_step + steps[i]
            used_edges = [*(self.used if step == first_step else []), path[step]]
            heapq.heappush(
                self.frontier,
                (
                    np.logaddexp(-self.score, -perturbed_scores[i]),
                    len(self.paths) - 1,
                    step,
                    used_edges,
                ),
            )

    def log_inclusions(self) -> list[float]:
        """Return each path's log inclusion probability, i.e. of exceeding the best unsampled perturbed score."""
        if not self.frontier:
            return [0.0] * len(self.paths)
        margins = [
            log_probability + self.frontier[0][0]
            for log_probability in self.log_probabilities
        ]
        return [
            (
                margin
                if margin < -35
                else math.log(-math.expm1(-math.exp(min(margin, 35))))
            )
            for margin in margins
        ]


def _sample_batch(
    texts: pa.Array,
    seeds: list[list[int]],
    vocabulary: Vocabulary,
    trie: np.ndarray,
    k: int,
    alpha: float,
) -> list[_AStarSearch]:
    """Run the searches for a batch of documents in lockstep. Each pass completes one more path per document."""
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = flatten_to_bytes(prefixed_texts)
    is_space = data == _SPACE
    chunks = split_into_chunks(data, offsets, is_space & ~np.roll(is_space, 1))
    lattice = _Lattice(chunks.distinct, vocabulary, trie, alpha)
    word_lengths = pc.binary_length(chunks.distinct).to_numpy()[chunks.codes]
    word_offsets = np.cumsum(word_lengths) - word_lengths

    searches = [_AStarSearch(lattice, np.random.default_rng(seed), k) for seed in seeds]
    draws = np.empty(len(data))
    for sample_index in range(k):
        nodes = lattice.word_starts[chunks.codes]
        positions = word_offsets.copy()
        active_searches = [
            (row, search)
            for row, search in enumerate(searches)
            if search.frontier or not sample_index
        ]
        for row, search in active_searches:
            search.random.random(out=draws[offsets[row] : offsets[row + 1]])
            if sample_index:
                prefix = search.branch()
                prefix_end = offsets[row] + lattice.length[prefix].sum(dtype=np.int64)
                word_index = (
                    np.searchsorted(word_offsets, prefix_end - 1, side="right") - 1
                )
                nodes[chunks.bounds[row] : word_index] = _END
                nodes[word_index], positions[word_index] = (
                    lattice.target[prefix[-1]],
                    prefix_end,
                )
        positions, edges = lattice.walk(nodes, positions, draws)
        bounds = np.searchsorted(positions, offsets)
        for row, search in active_searches:
            search.emit(edges[bounds[row] : bounds[row + 1]])
    return searches


def _decode(ids: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    """Decode lists of piece IDs to bytes, stripping the leading space added during encoding."""
    flat_ids = ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(piece_bytes))
    )
    data, offsets = flatten_to_bytes(
        piece_bytes.take(pc.if_else(in_vocabulary, flat_ids, None))
    )
    bounds = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    decoded = to_binary_array(data, offsets[bounds]).cast(pa.binary())
    return pc.if_else(
        pc.starts_with(decoded, " "), pc.binary_slice(decoded, 1, 2**31 - 1), decoded
    )


def sample_segmentations(
    docs: DataFrame, model_file: str, k: int = 2, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample `k` distinct segmentations of each full text, or all of them if it has fewer.

    Piece probabilities are raised to the power `alpha`; lower values give more varied samples. Random draws depend only
    on `seed` and `doc_id`, so results are deterministic across task retries and repartitioning.

    Returns one row per sample: `doc_id`, `rank` (1-based), `ids`, `log_probability`, `log_inclusion` and `round_trip`.
    Weighting a sample by its probability divided by its inclusion probability gives unbiased estimates over all
    segmentations. `round_trip` indicates whether the IDs decode to the original text.

    Texts are not normalised, and out-of-vocabulary characters use byte fallback. A null or empty text has a single
    empty segmentation. Rows with the same `doc_id`, including null, get the same draws, so duplicate rows give
    duplicate samples. Other columns are ignored, and empty input gives an empty result.
    """
    vocabulary = load_vocabulary(model_file)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_bytes = pa.array(vocabulary.spellings, pa.large_binary())
        trie = np.zeros(len(vocabulary.piece_at_state) * 256, np.int32)
        trie[list(vocabulary.trie)] = list(vocabulary.trie.values())

        for batch in batches:
            for row_range in row_ranges(batch["text"], _BATCH_BYTES):
                sub_batch = batch[row_range]
                seeds = [
                    [seed, key]
                    for key in sub_batch["key"].to_numpy().view(np.uint64).tolist()
                ]
                searches = _sample_batch(
                    sub_batch["text"], seeds, vocabulary, trie, k, alpha
                )
                row_indices = [
                    row for row, search in enumerate(searches) for _ in search.paths
                ]
                paths = [
                    search.lattice.piece[path]
                    for search in searches
                    for path in search.paths
                ]
                ids = pa.array(paths, pa.list_(pa.int32()))
                columns = {
                    "doc_id": sub_batch["doc_id"].take(row_indices),
                    "rank": pa.array(
                        [
                            n + 1
                            for search in searches
                            for n in range(len(search.paths))
                        ],
                        pa.int32(),
                    ),
                    "ids": ids,
                    "log_probability": [
                        value
                        for search in searches
                        for value in search.log_probabilities
                    ],
                    "log_inclusion": [
                        value
                        for search in searches
                        for value in search.log_inclusions()
                    ],
                    "round_trip": pc.equal(
                        _decode(ids, piece_bytes),
                        sub_batch["text"].cast(pa.binary()).take(row_indices),
                    ),
                }
                del searches
                yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id").alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    score_fields = "log_probability double, log_inclusion double"
    return texts.mapInArrow(
        sample_partition,
        f"doc_id long, rank int, ids array<int>, {score_fields}, round_trip boolean",
    )


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode an array of piece IDs to text.

    A null array gives null. Control, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    piece_bytes = pa.array(load_vocabulary(model_file).spellings, pa.large_binary())

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), _decode(id_lists, piece_bytes), None)

    return F.make_valid_utf8(decode_udf(ids).cast("string"))


def segment_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Sample two distinct segmentations of every document, for use as two views in subword regularisation."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    samples = sample_segmentations(
        docs,
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )
    if output_dir:
        samples.write.parquet(f"{output_dir}/segmentations.parquet")
    return samples
