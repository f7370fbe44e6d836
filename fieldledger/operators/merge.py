"""Upserts into a table whose business key has no uniqueness constraint.

A target table has a store-assigned `record_id` and a business key that may contain duplicates. When
several records share a key, syncs update the one with the lowest id. Inserted records have no id
until the hosted store assigns one.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.functions.values import null_if_empty, alias_columns, quote_identifier
from fieldledger.operators.dedupe import descending, first_per_key


def match_column_names(
    source_columns: Collection[str], target_columns: Collection[str]
) -> dict[str, str]:
    """Map each target column name to the matching source column name, ignoring case."""
    by_lower_case = {name.lower(): name for name in source_columns}
    return {
        name: by_lower_case[name.lower()]
        for name in target_columns
        if name.lower() in by_lower_case
    }


def missing_columns(expected: Collection[str], actual: Collection[str]) -> list[str]:
    matched = match_column_names(actual, expected)
    return [name for name in expected if name not in matched]


def select_existing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, skipping any that are missing from a manually edited table."""
    return df.select(*match_column_names(df.columns, names))


def get_canonical_target_records(target_df: DataFrame, key: str) -> DataFrame:
    """Return the record with the lowest id for each non-empty key."""
    return first_per_key(
        target_df.filter(F.col(key) != ""), [key], [F.asc_nulls_last("record_id")]
    )


def deduplicate_source_records(
    source_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the last record for each key. The `order_by` columns must uniquely identify a record.

    A record without a key gets a `problem`, unless it already has one, and a placeholder key that matches nothing.
    It is shuffled with the other records without causing skew, and can be rejected without reading the input twice.
    """
    missing_key_problem = F.when(F.isnull(null_if_empty(key)), f"no_{key}")
    updates = {
        "problem": (
            F.ifnull("problem", missing_key_problem)
            if "problem" in source_df.columns
            else missing_key_problem
        ),
        key: F.ifnull(null_if_empty(key), F.concat_ws("\0", F.lit(""), *order_by)),
    }
    return first_per_key(source_df.withColumns(updates), [key], descending(*order_by))


def match_to_target(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    target_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the matching target `record_id` and an `outcome` of 'updated' or 'created' to each source record.

    `source_df` must have one record per key. `target_columns` maps additional output columns to the
    target columns whose existing values they hold.
    """
    existing_df = get_canonical_target_records(target_df, key).select(
        key,
        "record_id",
        *alias_columns(target_columns or {}),
        F.lit("updated").alias("outcome"),
    )
    return source_df.join(existing_df, key, "left").fillna({"outcome": "created"})


def build_updated_columns(
    df: DataFrame, update_col: str, schema: StructType, erasable: Collection[str] = ()
) -> dict[str, Column]:
    """Build an expression for each column of `schema` that applies the fields of the struct `update_col`.

    A null struct leaves the row unchanged, and a null field leaves its column unchanged unless the
    field is in `erasable`. Fields that are not in the schema are dropped.
    """
    columns = {name: F.col(quote_identifier(name)) for name in schema.names}
    for name, source in match_column_names(
        df.schema[update_col].dataType.names, schema.names
    ).items():
        new_value = F.col(f"{update_col}.{quote_identifier(source)}").cast(
            schema[name].dataType
        )
        old_value = columns[name]
        columns[name] = (
            F.nvl2(update_col, new_value, old_value)
            if source in erasable
            else F.coalesce(new_value, old_value)
        )
    return columns


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null."""
    columns = {
        name: F.col(quote_identifier(source))
        for name, source in match_column_names(df.columns, schema.names).items()
    }
    return df.select(
        *(
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def join_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join each matched record to its target row as the struct column `change`.

    The record id is part of the join key, so a heavily duplicated business key does not cause skew.
    """
    packed_df = changes_df.select(F.struct("*").alias("change"))
    join_condition = F.equal_null("record_id", "change.record_id") & (
        F.col(key) == F.col(f"change.{key}")
    )
    return target_df.join(packed_df, join_condition, how)


def merge_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    erasable: Collection[str] = (),
    untouched: bool = True,
) -> DataFrame:
    """Upsert the result of `match_to_target` into the target, and return the rows with their `outcome`.

    If `untouched` is false, only updated and created rows are returned.
    """
    is_new = F.col("outcome") == "created"
    joined_df = join_changes(
        target_df, changes_df.filter(~is_new), key, "left" if untouched else "inner"
    )
    outcome = {"outcome": F.coalesce("change.outcome", F.lit("untouched"))}
    existing_df = joined_df.select(
        *alias_columns(
            build_updated_columns(joined_df, "change", target_df.schema, erasable)
            | outcome
        )
    )
    return existing_df.union(
        align_to_schema(changes_df.filter(is_new), target_df.schema).withColumn(
            "outcome", F.lit("created")
        )
    )
