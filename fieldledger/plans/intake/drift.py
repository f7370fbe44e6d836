"""Detect drift between raw records and the declared landing schema, to prevent silent data loss."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fieldledger.functions.json_values import is_object, is_string, get_json_value
from fieldledger.functions.times import utc_date
from fieldledger.functions.values import false_if_null, alias_columns
from fieldledger.operators.staging import stage
from fieldledger.sinks.run import Run
from fieldledger.sources.raw import (
    SITE_ADDRESS_PATH,
    TABLE_BY_ENDPOINT,
    get_record_schema,
    fitted,
    get_json_name,
    extract_raw_records,
)

_CONFORMS = "fits"


def _build_finding(
    path: Column | str, finding: Column | str, value: Column | None = None
) -> Column:
    drifted_value = F.lit(None).cast("variant") if value is None else value
    return F.array(
        F.struct(
            *alias_columns(
                {"path": F.lit(path), "finding": F.lit(finding), "value": drifted_value}
            )
        )
    )


def _is_present(value: Column) -> Column:
    return false_if_null(~F.is_variant_null(value)) & value.isNotNull()


def _check_object_fields(record: Column, schema: StructType, prefix: str) -> Column:
    """Check an object's fields against the schema and return the findings, or null if the value is not an object."""
    keys_by_type: dict[DataType, list[str]] = {}
    for field in schema:
        keys_by_type.setdefault(field.dataType, []).append(
            get_json_name(schema, field.name)
        )

    def check_field(entry: Column) -> Column:
        path = F.concat(F.lit(prefix), entry.key)
        case_expr = F
        for data_type, keys in keys_by_type.items():
            if isinstance(data_type, StructType | ArrayType):
                for key in keys:
                    case_expr = case_expr.when(
                        entry.key == key,
                        _check_container(entry.value, data_type, prefix + key),
                    )
            else:
                scalar_finding = F.nvl2(
                    fitted(entry.value, data_type),
                    _build_finding(path, _CONFORMS),
                    _build_type_mismatch_finding(path, entry.value),
                )
                case_expr = case_expr.when(entry.key.isin(keys), scalar_finding)
        return case_expr.otherwise(_build_finding(path, "unmapped", entry.value))

    entries = F.map_entries(get_json_value(record, "$", "map<string, variant>"))
    return F.flatten(
        F.transform(
            F.filter(entries, lambda entry: _is_present(entry.value)), check_field
        )
    )


def _build_type_mismatch_finding(path: Column | str, value: Column) -> Column:
    return _build_finding(path, "retyped", value)


def _check_container(
    value: Column, expected_type: StructType | ArrayType, path: str
) -> Column:
    """Return the findings for a struct or array field, recursing only if the value has the expected container type."""
    if isinstance(expected_type, StructType):
        nested_findings = _check_object_fields(value, expected_type, f"{path}.")
    else:
        elements = F.filter(get_json_value(value, "$", "array<variant>"), _is_present)
        element_findings = F.transform(
            elements,
            lambda element: _check_container(
                element, expected_type.elementType, f"{path}[]"
            ),
        )
        nested_findings = F.flatten(element_findings)
    string_address_finding = F.when(
        F.lit(path == SITE_ADDRESS_PATH) & is_string(value),
        _build_finding(path, _CONFORMS),
    )
    return F.coalesce(
        F.concat(_build_finding(path, _CONFORMS), nested_findings),
        string_address_finding,
        _build_type_mismatch_finding(path, value),
    )


def _detect_schema_drift(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return one row per response and path occurrence, plus a null-path row with each response's outcome."""
    schema = get_record_schema(endpoint)
    raw_records = extract_raw_records(responses, endpoint)
    records = F.when(F.isnull("problem"), F.filter("records", is_object))
    field_findings = F.flatten(
        F.transform(records, lambda record: _check_object_fields(record, schema, ""))
    )
    outcome = F.coalesce(
        "problem", F.when(F.array_size(records) > 0, "used").otherwise("empty")
    )
    response_finding = _build_finding(F.lit(None).cast("string"), outcome)
    all_findings = F.concat(response_finding, F.ifnull(field_findings, F.array()))
    return raw_records.select(
        "row_id",
        "endpoint",
        utc_date("fetched_at").alias("day"),
        F.inline(all_findings),
    )


def landing_schema_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 'unmapped' and 'retyped' paths with their response counts, and 'lost' paths, per endpoint and day.

    A declared path is 'lost' if it is absent but was present on the endpoint's previous day with records.
    `drifted_types` holds the type Spark infers from all values of a finding, which is the type to declare for a
    new field. Responses with no records are counted in `responses_left_out`.
    """
    with Run(spark, input_dir, output_dir).step("schema-drift") as step:
        responses = step.run.table("record_responses")
        findings = reduce(
            DataFrame.union,
            (
                _detect_schema_drift(responses, endpoint)
                for endpoint in TABLE_BY_ENDPOINT
            ),
        )
        # Conforming paths are excluded from the distinct count, so partial aggregation emits one row per task for each.
        finding_counts = stage(
            findings.groupBy("endpoint", "day", "path", "finding").agg(
                F.count_distinct(
                    F.when(F.col("finding") != _CONFORMS, F.col("row_id"))
                ).alias("responses"),
                F.schema_of_variant_agg("value").alias("inferred_type"),
            )
        ).rows
        outcomes = finding_counts.filter(F.isnull("path"))
        skipped_by_reason = outcomes.filter(F.col("finding") != "used").groupBy(
            "endpoint", F.col("finding").alias("reason")
        )
        step.replace(
            "responses_left_out",
            skipped_by_reason.agg(F.sum("responses").alias("responses")),
        )
        drifted_paths = finding_counts.filter(
            F.col("finding").isin("unmapped", "retyped")
        )
        step.replace("drifted_types", drifted_paths)

    # These DataFrames stay small: one row per day and declared path, regardless of the number of responses.
    days = outcomes.filter(F.col("finding") == "used").select("endpoint", "day")
    with_next_day = days.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("endpoint").orderBy("day"))
    )
    observed_paths = finding_counts.filter(
        F.col("finding").isin(_CONFORMS, "retyped")
    ).select("endpoint", "day", "path")
    expected_paths = observed_paths.join(
        with_next_day.dropna(), ["endpoint", "day"]
    ).select("endpoint", "next_day", "path")
    lost_paths = expected_paths.subtract(observed_paths).select(
        "*", F.lit("lost"), F.lit(0)
    )
    return drifted_paths.drop("inferred_type").union(lost_paths)
