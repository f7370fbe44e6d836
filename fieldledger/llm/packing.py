"""Tokenise documents and pack them into training sequences by solving a cutting-stock problem.

Documents are split into pieces no longer than a sequence. Only the histogram of piece lengths is collected to the
driver, where Gilmore-Gomory column generation decides how often to use each pattern of lengths. Pieces are then ranked
within each length, and that rank determines a piece's sequence and offset.

Token ids are stored as packed little-endian unsigned integers, which take half the space of an array column and can be
memory-mapped by training data loaders.
"""

import logging
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from fieldledger.llm.texts import (
    to_binary_array,
    split_into_chunks,
    flatten_to_bytes,
    with_memory_release,
    row_ranges,
)
from fieldledger.session import new_scratch_path

log = logging.getLogger(__name__)

# Column generation stops once the relative optimality gap is within this tolerance.
GAP_TOLERANCE = 0.001
# It also stops, logging the gap as a warning, if the total gain over this many rounds is below GAP_TOLERANCE / 4.
MAX_STALLED_ROUNDS = 20
# Pieces of the same length are ranked in hash buckets to avoid skew on common lengths.
PIECES_PER_BUCKET = 64
MAX_BUCKETS = 65_536
_BATCH_BYTES = 32 << 20
_WORDS_PER_CALL = 64
_CALLS_PER_BATCH = 512

# A pattern lists the lengths of the pieces that share a sequence.
Pattern = tuple[int, ...]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces after a visible ASCII or two-byte character. Byte-level tokens never span these."""
    follows_visible = np.zeros(len(data), bool)
    follows_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return follows_visible & (data == 0x20)


def _encode(
    tokenizer: Tokenizer, texts: list[str], dtype: np.dtype
) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _CALLS_PER_BATCH):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _CALLS_PER_BATCH], add_special_tokens=False
        )
        yield from (np.array(encoding.ids, dtype) for encoding in encodings)


def _encode_by_word(
    tokenizer: Tokenizer, token_sizes: np.ndarray, texts: pa.Array, dtype: np.dtype
) -> list[np.ndarray]:
    """Encode each distinct word once. Produces the same ids as encoding the full texts, several times faster."""
    data, offsets = flatten_to_bytes(texts)
    chunks = split_into_chunks(data, offsets, _word_starts(data))

    # Encode words in concatenated groups, then recover each word's ids from the cumulative token byte lengths.
    words, word_offsets = flatten_to_bytes(chunks.distinct)
    is_group_boundary = ~np.append(_word_starts(words), False)[word_offsets]
    is_group_boundary[::_WORDS_PER_CALL] = True
    word_groups = (
        to_binary_array(words, word_offsets[is_group_boundary])
        .cast(pa.large_string())
        .to_pylist()
    )
    ids = np.concatenate([np.empty(0, dtype), *_encode(tokenizer, word_groups, dtype)])
    id_offsets = np.searchsorted(
        np.cumsum(token_sizes[ids]), word_offsets, side="right"
    )

    packed, packed_offsets = flatten_to_bytes(
        to_binary_array(ids, id_offsets * dtype.itemsize).take(chunks.codes)
    )
    return [
        packed[start:end].view(dtype)
        for start, end in pairwise(packed_offsets[chunks.bounds])
    ]


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, id_bytes: int = 2
) -> DataFrame:
    """Tokenise each document and return `doc_id`, the token count `doc_tokens` and the packed `ids`.

    `ids` holds the full text's token ids followed by `end_id`, each stored in `id_bytes` bytes. `tokenizer_file` is a
    Hugging Face tokenizer file that the driver can read. Null or empty text produces only `end_id`. Each input row
    produces one output row, regardless of its id. Other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if (
        max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
        >= 256**id_bytes
    ):
        raise ValueError(f"The ids do not fit in {id_bytes} bytes")
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    dtype = np.dtype(f"<u{id_bytes}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        can_encode_by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and all(
                token.content.isascii()
                and " " not in token.content
                and not token.rstrip
                for token in added_tokens
            )
        )
        if can_encode_by_word and isinstance(tokenizer.model, models.BPE):
            # Words are already deduplicated, so the model's word cache would only add overhead.
            tokenizer.model._resize_cache(0)
        # Byte-level tokens use one character per byte, so string length equals size in bytes.
        token_sizes = np.array(
            [
                len(tokenizer.id_to_token(token) or "")
                for token in range(tokenizer.get_vocab_size())
            ]
        )
        end_bytes = np.array([end_id], dtype).tobytes()

        for batch in batches:
            for row_slice in row_ranges(batch["text"], _BATCH_BYTES):
                texts = batch["text"][row_slice].fill_null("")
                if can_encode_by_word:
                    encoded = _encode_by_word(tokenizer, token_sizes, texts, dtype)
                else:
                    encoded = list(_encode(tokenizer, texts.to_pylist(), dtype))
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "doc_tokens": pa.array(
                        [len(ids) + 1 for ids in encoded], pa.int64()
                    ),
                    "ids": pa.array(
                        (ids.tobytes() + end_bytes for ids in encoded), pa.binary()
                    ),
                }
                yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        with_memory_release(encode), "doc_id long, doc_tokens long, ids binary"
    )


def _best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Solve the pricing subproblem, an unbounded knapsack, to find the highest-value pattern containing each length.

    `lengths` must be sorted in ascending order. Patterns are returned as lists of indices into `lengths`.
    """
    # Break ties in favour of patterns with fewer pieces.
    values = prices - 1e-9
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for remaining, num_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    ):
        if num_fitting:
            totals = (
                best_value[remaining - lengths[:num_fitting]] + values[:num_fitting]
            )
            if totals[best_piece := totals.argmax()] > 0:
                best_value[remaining], last_piece[remaining] = (
                    totals[best_piece],
                    best_piece,
                )

    patterns = []
    for first_piece in reversed(range(len(lengths))):
        pattern = [first_piece]
        remaining = capacity - lengths[first_piece]
        while (piece := last_piece[remaining]) >= 0:
            pattern.append(piece)
            remaining -= lengths[piece]
        patterns.append(pattern)
    return patterns


def solve_cutting_stock(
    demand: dict[int, int], capacity: int, cut_cost: float
) -> dict[Pattern, float]:
    """Solve the LP relaxation: return fractional pattern counts that meet `demand` with the fewest sequences.

    A piece may also be left out of all patterns and split at a sequence boundary, at a cost of its length times
    `1 + cut_cost`. These columns form the initial basis of the revised simplex method.
    """
    lengths = np.array(sorted(demand), np.int64)
    amounts = np.array([demand[length] for length in lengths], float)
    split_costs = lengths / capacity * (1 + cut_cost)
    demand_counts = amounts.copy()
    lower_bound = amounts @ lengths / capacity
    # Perturb the right-hand side to keep the simplex method from cycling.
    amounts += np.random.default_rng(0).uniform(1e-7, 1e-6, len(lengths))
    basis_inv, costs, prices = (
        np.eye(len(lengths)),
        split_costs.copy(),
        split_costs.copy(),
    )
    basis: list[list[int] | None] = [None] * len(lengths)

    history = []
    while len(lengths):
        candidates = [
            (1.0, pattern, pattern)
            for pattern in _best_patterns(lengths, prices, capacity)
        ]
        candidates += [(cost, [piece], None) for piece, cost in enumerate(split_costs)]
        # Scaling the dual prices until no column's value exceeds its cost gives a lower bound on the optimum.
        max_price_ratio = max(
            prices[column].sum() / cost for cost, column, _ in candidates
        )
        lower_bound = max(lower_bound, prices @ demand_counts / max_price_ratio)
        improved = False
        for cost, column, pattern in candidates:
            if (saving := prices[column].sum() - cost) < 1e-6:
                continue
            direction = basis_inv[:, column].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = amounts[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            basis_inv[leaving], amounts[leaving], costs[leaving], basis[leaving] = (
                pivot_row,
                step,
                cost,
                pattern,
            )
            prices -= saving * pivot_row
            improved = True
        history.append(costs @ amounts)
        gap = history[-1] / lower_bound - 1
        if not improved or gap <= GAP_TOLERANCE:
            log.info("The packing plan is within %.3f%% of the best one", 100 * gap)
            break
        if (
            len(history) > MAX_STALLED_ROUNDS
            and history[-1 - MAX_STALLED_ROUNDS] / history[-1] - 1 < GAP_TOLERANCE / 4
        ):
            log.warning(
                "The packing plan stopped improving, at most %.3f%% above the best one",
                100 * gap,
            )
            break
    return {
        tuple(sorted(lengths[pattern].tolist(), reverse=True)): amount
        for pattern, amount in zip(basis, amounts.tolist(), strict=True)
        if pattern
    }


def round_patterns(
    demand: dict[int, int], plan: dict[Pattern, float]
) -> tuple[Counter[Pattern], Counter[int]]:
    """Round a fractional plan and return the integer pattern counts and the leftover pieces.

    Counts are rounded down, then rounded up while enough pieces remain, largest fractional part first.
    """
    pattern_counts = Counter()
    leftovers = Counter(demand)
    targets = [(pattern, int(amount)) for pattern, amount in plan.items()]
    targets += [
        (pattern, 1)
        for pattern in sorted(plan, key=lambda pattern: -(plan[pattern] % 1))
    ]
    for pattern, target_count in targets:
        piece_counts = Counter(pattern)
        allocated = min(
            target_count,
            *(leftovers[length] // count for length, count in piece_counts.items()),
        )
        pattern_counts[pattern] += allocated
        leftovers.subtract(
            {length: count * allocated for length, count in piece_counts.items()}
        )
    return +pattern_counts, +leftovers


def _plan_piece_offsets(
    pattern_counts: Counter[Pattern], leftovers: Counter[int], capacity: int
) -> list[tuple[int, ...]]:
    """Map each length's rank ranges to token positions in the concatenation of all sequences.

    Each row is (length, first rank, exclusive end rank, first position, adjacent pieces per run, stride between runs).
    Leftover pieces are placed contiguously after the patterns.
    """
    placements, ranks, position = [], Counter(), 0
    for pattern, num_sequences in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, run_size in Counter(pattern).items():
            first_rank, ranks[length] = (
                ranks[length],
                ranks[length] + num_sequences * run_size,
            )
            placements.append(
                (
                    length,
                    first_rank,
                    ranks[length],
                    position + offset,
                    run_size,
                    capacity,
                )
            )
            offset += length * run_size
        position += num_sequences * capacity
    for length, num_pieces in sorted(leftovers.items(), reverse=True):
        placements.append(
            (length, ranks[length], ranks[length] + num_pieces, position, 1, length)
        )
        position += num_pieces * length
    return placements


def pack(tokens: DataFrame, capacity: int = 1024, cut_cost: float = 0.02) -> DataFrame:
    """Pack the output of `tokenize` into sequences of at most `capacity` tokens, and return one row per piece.

    Each piece has `doc_id`, `start` and `length` within its document, `doc_tokens`, `sequence_id`, `offset` and `ids`.
    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous. Documents are split every
    `capacity` tokens. A piece is split once more only if it is left over from rounding, or if every pattern for it
    needs more than about `cut_cost` of padding, so the padding ratio stays near or below that value for any lengths.

    The result is independent of partitioning. Duplicate rows are packed separately, null ids are kept, pieces of equal
    length are ordered by a hash of their id, and empty input returns an empty result.
    """
    spark = tokens.sparkSession
    scratch_path = new_scratch_path(tokens.sparkSession)
    tokens.select("doc_id", "doc_tokens", "ids").write.option(
        "compression", "zstd"
    ).parquet(scratch_path)
    id_bytes = (F.octet_length("ids") / F.col("doc_tokens")).cast("int")
    length = F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start"))
    pieces = (
        spark.read.parquet(scratch_path)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
        )
        .withColumns({"length": length, "id_bytes": id_bytes})
        .withColumn(
            "ids",
            F.substring(
                "ids",
                F.col("start") * F.col("id_bytes") + 1,
                length * F.col("id_bytes"),
            ),
        )
    )

    # At most `capacity` rows are collected to the driver, and the plan has at most two patterns per row.
    demand = dict(pieces.groupBy("length").count().collect())
    pattern_counts, leftovers = round_patterns(
        demand, solve_cutting_stock(demand, capacity, cut_cost)
    )
    placements = spark.createDataFrame(
        _plan_piece_offsets(pattern_counts, leftovers, capacity),
        "length long, first_rank long, end_rank long, first_position long, side_by_side long, stride long",
    )

    num_buckets = min(MAX_BUCKETS, 1 + sum(demand.values()) // PIECES_PER_BUCKET)
    pieces = pieces.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_buckets))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    )
    bucket_offsets = (
        pieces.groupBy("length", "bucket")
        .count()
        .select(
            "length",
            "bucket",
            (cumulative_count - F.col("count")).alias("ranks_before"),
        )
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    ranked = (
        pieces.withColumn("place", F.row_number().over(bucket_window))
        .join(bucket_offsets, ["length", "bucket"])
        .withColumn("rank", F.col("ranks_before") + F.col("place") - 1)
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    position = (
        F.col("first_position")
        + F.floor(relative_rank / F.col("side_by_side")) * F.col("stride")
        + relative_rank % F.col("side_by_side") * F.col("length")
    )
    positioned = (
        ranked.join(F.broadcast(placements), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn("position", position)
    )

    # Only leftover pieces can cross a sequence boundary. The overflow continues in the next sequence.
    head_length = F.least("length", capacity - F.col("position") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    part_offset = F.col("skipped")
    part_length = F.col("taken")
    return (
        positioned.select("*", F.inline(parts))
        .filter(part_length > 0)
        .select(
            "doc_id",
            (F.col("start") + part_offset).alias("start"),
            part_length.alias("length"),
            "doc_tokens",
            F.floor((F.col("position") + part_offset) / capacity).alias("sequence_id"),
            ((F.col("position") + part_offset) % capacity).alias("offset"),
            F.substring(
                "ids",
                part_offset * F.col("id_bytes") + 1,
                part_length * F.col("id_bytes"),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0, id_bytes: int = 2
) -> DataFrame:
    """Concatenate the pieces from `pack` into one row per sequence.

    `input_ids` holds `capacity` packed ids: `n_tokens` document tokens, padded with `pad_id`. `doc_ids`, `starts` and
    `lengths` describe the pieces in order, as needed to build an attention mask.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.length", F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("n_tokens"),
        F.rpad(
            concatenated_ids,
            capacity * id_bytes,
            F.lit(pad_id.to_bytes(id_bytes, "little")),
        ).alias("input_ids"),
    )


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _checksum(ids: Column) -> Column:
    """Compute the CRC-32 of two-byte ids, widened to four bytes so that it is independent of the storage width."""

    @F.arrow_udf("long")
    def crc32(packed: pa.Array) -> pa.Array:
        widened = (
            np.frombuffer(piece.as_buffer(), "<u2").astype("<u4") for piece in packed
        )
        return pa.array(map(zlib.crc32, widened), pa.int64())

    return crc32(ids)


def pack_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return an index of each piece's sequence and offset.

    If `output_dir` is set, the padded sequences and the index are written there.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    pieces = pack(tokenize(docs, tokenizer_file or default_tokenizer_file()))
    index = pieces.select(
        "doc_id",
        "start",
        "length",
        _checksum(F.col("ids")).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    if output_dir:
        assemble_sequences(pieces).write.parquet(f"{output_dir}/sequences.parquet")
        index.write.parquet(f"{output_dir}/sequence_index.parquet")
    return index
