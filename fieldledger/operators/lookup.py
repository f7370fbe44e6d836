"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.bloom import apply_bloom_filter
from fieldledger.operators.staging import stage

# Maximum number of salt buckets per key: roughly the core count of a large cluster.
NUM_SALTS = 8192

# Maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_BYTES = 64 * 1024 * 1024
_HASH_ENTRY_BYTES = 48


def apply_salted_lookup(
    rows: DataFrame,
    key: str,
    spread_by: str,
    lookup_fn: Callable[[DataFrame], DataFrame],
    how: str = "left",
) -> DataFrame:
    """Enrich each row with the columns that `lookup_fn` returns for its key.

    Rows are salted by `spread_by`, a column that distinguishes them. `lookup_fn` receives the distinct
    (key, salt) pairs and adds columns to them, returning at most one row per pair. A hot key is thus looked
    up at most `NUM_SALTS` times and joined back in as many buckets, while a rare key is not replicated.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))
    )
    keys_df = salted_df.select(key, "_salt").filter(F.isnotnull(key)).distinct()
    return salted_df.join(lookup_fn(keys_df), [key, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    small: bool = False,
) -> DataFrame:
    """Join rows to a lookup table of any size that has one row per key.

    Uses a broadcast join if `small` (as returned by `stage_and_check_broadcast`), otherwise a salted join.
    """
    if small:
        return rows.join(F.broadcast(table), key, how)
    return apply_salted_lookup(
        rows, key, spread_by, lambda keys_df: keys_df.join(table, key), how
    )


def stage_and_check_broadcast(table: DataFrame) -> tuple[DataFrame, bool]:
    """Stage a table and return it with a flag for whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_ENTRY_BYTES
    staged = stage(table, {"bytes": F.zeroifnull(F.sum(row_bytes))})
    return staged.rows, staged.figures["bytes"] <= BROADCAST_BYTES


def join_lookup_adaptive(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Like `join_lookup`, but measure the table first and broadcast it if it is small, avoiding a shuffle."""
    table, small = stage_and_check_broadcast(table)
    return join_lookup(rows, table, key, spread_by, how, small)


def prefilter_by_ids(
    rows: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Drop rows whose integer key is not in `keys_df`, without shuffling them.

    Uses an exact broadcast join for few keys, otherwise a Bloom filter. `keys_df` must hold at most `num_keys`
    keys, all unique. This is only an optimization: the caller still joins on the key, so the result is the same.
    """
    if num_keys * _HASH_ENTRY_BYTES > BROADCAST_BYTES:
        return apply_bloom_filter(rows, keys_df, key, num_keys, BROADCAST_BYTES)
    # Use an inner join because a semi join would prevent nested column pruning in the scan.
    return rows.join(F.broadcast(keys_df.select(key)), key)
