"""Parse the service's raw JSON responses to single-record and search requests into typed rows.

The service is loosely typed, so numeric strings are accepted as numbers and integers as strings. Any other value
that does not match its declared type becomes null, and the rest of the record is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fieldledger.functions.json_values import (
    is_object,
    is_string,
    get_json_string,
    get_json_value,
)
from fieldledger.functions.values import false_if_null, alias_columns
from fieldledger.sources.responses import parse_json_responses
from fieldledger.sources.schemas import (
    DETAIL_PAYLOAD_FIELDS,
    INVOICE_FIELDS,
    INVOICE_JSON_NAMES,
    JOB,
    SEARCH_HIT_FIELDS,
    SOURCE_SCHEMAS,
    struct_ddl,
)

TABLE_BY_ENDPOINT = {
    "job_document": "job_details",
    "job_card": "job_cards",
    "quote_totals": "quote_totals",
    "works_order": "works_orders",
    "invoice": "invoice_feed",
    "job_search": "job_search_hits",
}
# Mappings from field name to JSON key where they differ, keyed by a discriminator field unique to each object type.
_JSON_NAMES = {
    "doc_number": INVOICE_JSON_NAMES,
    "job_card": {"job_card": "jobCard", "site_contact": "siteContact"},
    "job_contact_id": {"job_contact_id": "jobContactId"},
}
_JOB_CARD_FIELDS = {
    "job": struct_ddl({"internal_id": "string", "description": "string"}),
    "customer": SOURCE_SCHEMAS["job_cards"]["customer"],
    "site": SOURCE_SCHEMAS["job_cards"]["site"],
    "quote": struct_ddl({"id": "bigint", "published_at": "string"}),
}
# Source paths for table columns that do not map to the record field of the same name.
_COLUMN_SOURCE_OVERRIDES = {
    "job_document": {"job_id": "asked_id", "payload": "record"},
    "job_card": {
        "job_id": "asked_id",
        "internal_id": "record.job.internal_id",
        "description": "record.job.description",
        "quote_id": "record.quote.id",
        "quote_published_at": "record.quote.published_at",
    },
    "quote_totals": {"quote_id": "asked_id"},
    "works_order": {"works_order_id": "asked_id"},
}
# In a job document, this field may be a string instead of an object.
SITE_ADDRESS_PATH = "jobCard.job.site_address"


def get_json_name(parent_schema: StructType, field_name: str) -> str:
    """Return the JSON key for a schema field."""
    return next(
        (
            json_names.get(field_name, field_name)
            for discriminator, json_names in _JSON_NAMES.items()
            if discriminator in parent_schema.names
        ),
        field_name,
    )


def _to_raw_schema(data_type: DataType) -> DataType:
    """Convert a declared type to its raw schema, with JSON keys as field names and every scalar as a variant."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    get_json_name(data_type, f.name), _to_raw_schema(f.dataType)
                )
                for f in data_type
            ]
        )
    return (
        ArrayType(_to_raw_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def fitted(raw_value: Column, data_type: DataType) -> Column:
    """Cast a value in the `_to_raw_schema` format to `data_type`. Incompatible values become null."""
    if isinstance(data_type, StructType):
        fields = {
            f.name: fitted(raw_value[get_json_name(data_type, f.name)], f.dataType)
            for f in data_type
        }
        return F.when(raw_value.isNotNull(), F.struct(*alias_columns(fields)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            raw_value, lambda element: fitted(element, data_type.elementType)
        )
    variant_type = F.schema_of_variant(raw_value)
    text = get_json_string(raw_value, "$")
    if isinstance(data_type, StringType):
        # An integer wider than 64 bits is parsed as a decimal.
        return F.when(
            variant_type.isin(
                "STRING",
                "BIGINT",
                *(f"DECIMAL({precision},0)" for precision in range(19, 39)),
            ),
            text,
        )
    if isinstance(data_type, BooleanType):
        return F.when(variant_type == "BOOLEAN", text == "true")
    if isinstance(data_type, DecimalType):
        return F.when(
            (variant_type != "STRING") | text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
            text.try_cast(data_type),
        )
    return F.regexp_extract(text, r"\A(-?[0-9]+)(\.0+)?\z", 1).try_cast(data_type)


def cast_to_struct(value: Column, fields: dict[str, str]) -> Column:
    """Cast a JSON object to a struct with the given fields. Non-object values become null."""
    schema = DataType.fromDDL(struct_ddl(fields))
    raw_array = F.array(
        get_json_value(value, "$", _to_raw_schema(schema).simpleString())
    )
    # Wrapping the object in an array means it is parsed once rather than once per field.
    return F.get(fitted(raw_array, ArrayType(schema)), 0)


def _with_site_address_text(record: Column, field_path: str, raw_job: Column) -> Column:
    """Set `field_path` on a typed record to the raw job's site address if that is a string, or to null otherwise."""
    site_address = get_json_value(raw_job, "$.site_address")
    address_text = F.when(is_string(site_address), get_json_string(site_address, "$"))
    # `withField` repeats the struct expression for every field it keeps. Wrapping it in an array evaluates it once.
    return F.get(
        F.transform(
            F.array(record), lambda element: element.withField(field_path, address_text)
        ),
        0,
    )


def parse_job(path: str) -> Column:
    """Parse the job at `path` in `document`. A site address sent as a string goes to `site_address_text`."""
    raw_job = get_json_value("document", path)
    return _with_site_address_text(
        cast_to_struct(raw_job, JOB), "site_address_text", raw_job
    )


def _get_record_fields(endpoint: str) -> dict[str, str]:
    fields_by_endpoint = {
        "job_document": DETAIL_PAYLOAD_FIELDS,
        "job_card": _JOB_CARD_FIELDS,
        "invoice": INVOICE_FIELDS,
        "job_search": SEARCH_HIT_FIELDS,
    }
    table_schema = SOURCE_SCHEMAS[TABLE_BY_ENDPOINT[endpoint]]
    return fields_by_endpoint.get(endpoint) or {
        name: data_type
        for name, data_type in table_schema.items()
        if name not in _COLUMN_SOURCE_OVERRIDES[endpoint]
    }


def get_record_schema(endpoint: str) -> StructType:
    """Return the schema of the source fields that are landed for an endpoint."""

    def drop_derived_fields(data_type: DataType) -> DataType:
        if not isinstance(data_type, StructType):
            return data_type
        return StructType(
            [
                StructField(f.name, drop_derived_fields(f.dataType))
                for f in data_type
                if f.name != "site_address_text"
            ]
        )

    return drop_derived_fields(
        DataType.fromDDL(struct_ddl(_get_record_fields(endpoint)))
    )


def _extract_raw_record(endpoint: str) -> Column:
    """Extract the raw record from a response's `document`, or the array of hits for a search."""
    value = get_json_value("document", "$.value")
    if endpoint == "works_order":
        return F.coalesce(value, "document")
    if endpoint == "invoice":
        return F.coalesce(value, get_json_value("document", "$.invoice"), "document")
    return (
        get_json_value("document", "$.value.job", "array<variant>")
        if endpoint == "job_search"
        else value
    )


def _parse_record(endpoint: str) -> Column:
    """Parse the typed record from a response's `document`, or from `hit` for a search."""
    record = cast_to_struct(
        F.col("hit") if endpoint == "job_search" else _extract_raw_record(endpoint),
        _get_record_fields(endpoint),
    )
    if endpoint == "job_document":
        return _with_site_address_text(
            record,
            "job_card.job.site_address_text",
            get_json_value("document", "$.value.jobCard.job"),
        )
    return record


def _validate_responses(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's responses into `document` and set `problem` on those that cannot be landed."""
    key_column = "search_term" if endpoint == "job_search" else "asked_id"
    error_reason = F.when(~false_if_null(is_object("document")), "unreadable").when(
        F.isnull(key_column), "keyless"
    )
    if endpoint != "job_document":
        error_reason = error_reason.when(
            get_json_string("document", "$.result") != "success", "failed"
        )
    return parse_json_responses(responses_df, endpoint, long_integers=True).withColumn(
        "problem", error_reason
    )


def extract_raw_records(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's responses with their `problem` and a `records` array of untyped candidate records."""
    raw_record = _extract_raw_record(endpoint)
    return _validate_responses(responses_df, endpoint).withColumn(
        "records", raw_record if endpoint == "job_search" else F.array(raw_record)
    )


def parse_typed_responses(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return one row per endpoint response, or per search hit, with its `position`, `outcome` and `record`.

    The outcome is 'unreadable', 'keyless', 'failed', 'empty' or 'landed'. Job documents are landed regardless
    of their API result, so that failed requests are recorded. Only invalid responses keep their `body`.
    """
    df = _validate_responses(responses_df, endpoint).withColumn("position", F.lit(0))
    if endpoint == "job_search":
        raw_hits = F.when(F.isnull("problem"), _extract_raw_record(endpoint))
        indexed_hits = F.transform(
            raw_hits,
            lambda hit, position: F.struct(position.alias("place"), hit.alias("hit")),
        )
        exploded_hits = F.inline_outer(
            F.filter(indexed_hits, lambda item: is_object(item.hit))
        )
        df = df.select("*", exploded_hits).withColumn("position", F.zeroifnull("place"))
    is_empty = F.isnull("record") & F.lit(endpoint != "job_document")
    return df.withColumn(
        "record", F.when(F.isnull("problem"), _parse_record(endpoint))
    ).select(
        "row_id",
        "fetched_at",
        "endpoint",
        "asked_id",
        "search_term",
        "position",
        F.coalesce("problem", F.when(is_empty, "empty").otherwise("landed")).alias(
            "outcome"
        ),
        fitted(get_json_value("document", "$.result"), StringType()).alias(
            "api_result"
        ),
        "record",
        F.when(F.isnotnull("problem"), F.col("body")).alias("body"),
    )


def to_table_rows(landed_df: DataFrame, endpoint: str) -> DataFrame:
    """Project rows from `parse_typed_responses` onto the schema of the endpoint's table."""
    table_schema = SOURCE_SCHEMAS[TABLE_BY_ENDPOINT[endpoint]]
    passthrough_columns = {
        name: name for name in ("row_id", "fetched_at", "search_term", "api_result")
    }
    column_sources = passthrough_columns | _COLUMN_SOURCE_OVERRIDES.get(endpoint, {})
    return landed_df.select(
        *alias_columns(
            {name: column_sources.get(name, f"record.{name}") for name in table_schema}
        )
    )
