"""Type conversion for search hits, in which the source sends every value as a string."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.times import parse_timestamp
from fieldledger.functions.values import (
    MONEY_TYPE,
    parse_digits,
    alias_columns,
    parse_number,
)
from fieldledger.settings import SOURCE_TIMEZONE
from fieldledger.sinks.run import Run


def _parse_flag(text: Column) -> Column:
    return F.when(text.isin("0", "1"), text == "1")


def typed_search_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    zone: str = SOURCE_TIMEZONE,
) -> DataFrame:
    """Write the search hits with typed columns. Unparseable fields are set to null and listed in `bad_fields`.

    `zone` is the time zone assumed for timestamps without a UTC offset.
    """
    parsers = {
        "job_id": parse_digits,
        "customer_id": parse_digits,
        "customer_budget": lambda text: parse_number(text, MONEY_TYPE),
        **dict.fromkeys(
            ("longitude", "latitude"), lambda text: parse_number(text, "double")
        ),
        **dict.fromkeys(("on_hold", "archived", "deleted"), _parse_flag),
        **dict.fromkeys(
            ("created_at", "last_modified"), lambda text: parse_timestamp(text, zone)
        ),
    }
    typed_columns = {name: parse(F.trim(name)) for name, parse in parsers.items()}
    parse_failures = [
        F.when((F.trim(f"sent.{name}") != "") & F.isnull(name), name)
        for name in sorted(parsers)
    ]

    with Run(spark, input_dir, output_dir).step("type-search-hits") as step:
        hits = step.run.table("job_search_hits").select(
            "row_id",
            *alias_columns(typed_columns),
            F.col("default_invoice_due_days").alias("due_terms"),
            F.struct(*parsers).alias("sent"),
        )
        validated_hits = hits.withColumn(
            "bad_fields", F.array_compact(F.array(*parse_failures))
        ).drop("sent")
        write_result = step.replace(
            "typed_search_hits",
            validated_hits,
            {"flawed": F.count_if(F.size("bad_fields") > 0)},
        ).result()
        step.report(hits=write_result.count, **write_result.figures)
        return write_result.rows
