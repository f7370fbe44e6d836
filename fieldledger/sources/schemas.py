"""Schema definitions for the source tables, the JSON objects in API responses, and the target tables."""

from fieldledger.functions.values import MONEY_TYPE


def _fields_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def struct_ddl(fields: dict[str, str]) -> str:
    return f"struct<{to_ddl(fields)}>"


def struct_array_ddl(fields: dict[str, str]) -> str:
    return f"array<{struct_ddl(fields)}>"


INGESTION_FIELDS = {"row_id": "bigint", "fetched_at": "timestamp_ltz"}

ADDRESS_FIELDS = _fields_of_type(
    "string",
    "address_1",
    "address_2",
    "address_suburb",
    "address_city",
    "address_region",
    "address_country",
    "address_postcode",
)

CONTACT_FIELDS = {
    "id": "bigint",
    **_fields_of_type(
        "string", "contact_type", "first_name", "last_name", "position", "company_name"
    ),
    **ADDRESS_FIELDS,
    "contact_items": struct_array_ddl(
        _fields_of_type("string", "contact_type", "contact_val")
    ),
}

INVOICE_FIELDS = {
    **_fields_of_type("bigint", "id", "invoice_id"),
    **_fields_of_type(
        "string",
        "public_id",
        "invoice_number",
        "doc_number",
        "reference",
        "doc_ref",
        "status",
    ),
    **_fields_of_type(MONEY_TYPE, "amount", "amount_paid", "paid_amount", "total"),
    **_fields_of_type(
        MONEY_TYPE,
        "draft_claim_amount_incl_tax",
        "claim_amount",
        "claim_amount_incl_tax",
    ),
    **_fields_of_type("string", "doc_date", "invoice_date", "created_at", "due_date"),
    **_fields_of_type("boolean", "is_final", "is_sent"),
    **_fields_of_type("string", "description", "credit_note"),
    "line_items": struct_array_ddl(
        {"description": "string", "quantity": "decimal(18,4)", "unit_price": MONEY_TYPE}
    ),
    **_fields_of_type(
        "string",
        "job_id",
        "job_number",
        "site_address",
        "customer_name",
        "customer_full_name",
    ),
}

# Maps invoice column names to their JSON keys, where the two differ.
INVOICE_JSON_NAMES = {
    "doc_number": "number",
    "doc_ref": "ref",
    "doc_date": "date",
    "line_items": "items",
}

JOB_SUMMARY_FIELDS = {
    **_fields_of_type("string", "internal_id", "internal_job_id"),
    "customer_id": "bigint",
    **_fields_of_type(
        "string",
        "brief_description",
        "description",
        "job_status",
        "status_name",
        "job_type_name",
    ),
    **_fields_of_type(
        "string",
        "customer_full_name",
        "customer_name",
        "site_address",
        "created_at",
        "date_last_modified",
    ),
    **_fields_of_type(MONEY_TYPE, "total_claimed", "total_paid"),
    "has_invoice": "boolean",
    "invoice_count": "int",
}

CUSTOMER_FIELDS = {
    "customer_full_name": "string",
    **_fields_of_type(
        struct_ddl(CONTACT_FIELDS),
        "billing_contact",
        "main_contact",
        "postal_address",
        "physical_address",
    ),
}

JOB = {
    "id": "bigint",
    **_fields_of_type("string", "job_id", "internal_id"),
    "internal_job_id": "bigint",
    **_fields_of_type(
        "string",
        "status_name",
        "job_status",
        "job_type_name",
        "brief_description",
        "long_description",
    ),
    **_fields_of_type("string", "created_at", "company_name"),
    "customer_id": "bigint",
    **_fields_of_type("string", "customer_name", "customer_full_name"),
    "site_address": struct_ddl(CONTACT_FIELDS),
    "site_address_text": "string",
    "site_contact": struct_ddl({"address": struct_ddl(CONTACT_FIELDS)}),
    **_fields_of_type(struct_ddl(CONTACT_FIELDS), "main_contact", "billing_contact"),
    "customer": struct_ddl(CUSTOMER_FIELDS),
    "invoices": struct_array_ddl(INVOICE_FIELDS),
}

DETAIL_PAYLOAD_FIELDS = {
    "job_card": struct_ddl(
        {
            "job_contact_id": "bigint",
            "invoices": struct_array_ddl(INVOICE_FIELDS),
            "job": struct_ddl(JOB),
        }
    ),
    "site_contact": struct_ddl(CONTACT_FIELDS),
    "invoices": struct_array_ddl(INVOICE_FIELDS),
    **_fields_of_type(MONEY_TYPE, "total_paid", "total_claimed"),
}

SEARCH_HIT_FIELDS = _fields_of_type(
    "string",
    "job_id",
    "internal_job_id",
    "public_internal_job_id",
    "works_order_id",
    "suffix",
    "site_visit_title",
    "site_visit_status",
    "job_status",
    "job_status_name",
    "job_type",
    "job_type_name",
    "brief_description",
    "long_description",
    "customer_id",
    "customer_full_name",
    "customer_budget",
    "on_hold",
    "archived",
    "deleted",
    "created_at",
    "default_invoice_due_days",
    "recur_instance_date",
    "last_modified",
    *ADDRESS_FIELDS,
    "longitude",
    "latitude",
    "weight",
)

SOURCE_SCHEMAS = {
    "job_feed": {**INGESTION_FIELDS, "job_id": "bigint", **JOB_SUMMARY_FIELDS},
    "job_details": {
        **INGESTION_FIELDS,
        "job_id": "bigint",
        "api_result": "string",
        "payload": struct_ddl(DETAIL_PAYLOAD_FIELDS),
    },
    "api_responses": {
        **INGESTION_FIELDS,
        "endpoint": "string",
        **_fields_of_type("bigint", "team_id", "crawl_id"),
        "page_no": "int",
        "body": "string",
    },
    "record_responses": {
        **INGESTION_FIELDS,
        "endpoint": "string",
        "asked_id": "bigint",
        **_fields_of_type("string", "search_term", "body"),
    },
    "invoice_feed": {**INGESTION_FIELDS, **INVOICE_FIELDS},
    "works_orders": {
        "works_order_id": "bigint",
        "order_number": "string",
        "job_id": "bigint",
        "job_number": "string",
        "total": MONEY_TYPE,
        "created_at": "string",
        "customer": struct_ddl({"name": "string"}),
        **_fields_of_type("string", "customer_name", "long_description"),
        "invoice": struct_ddl(INVOICE_FIELDS),
        "invoices": struct_array_ddl(INVOICE_FIELDS),
    },
    "job_cards": {
        "job_id": "bigint",
        **_fields_of_type("string", "internal_id", "description"),
        "customer": struct_ddl(
            {
                "id": "bigint",
                **_fields_of_type("string", "full_name", "email", "phone", "mobile"),
            }
        ),
        "site": struct_ddl({"id": "bigint", "full_address": "string"}),
        "quote_id": "bigint",
        "quote_published_at": "string",
    },
    "quote_totals": {
        "quote_id": "bigint",
        **_fields_of_type(MONEY_TYPE, "subtotal", "tax", "total"),
        "line_items": struct_array_ddl(
            {
                "id": "bigint",
                "name": "string",
                **_fields_of_type(MONEY_TYPE, "price", "total", "tax"),
            }
        ),
    },
    "job_search_hits": {
        **INGESTION_FIELDS,
        "search_term": "string",
        **SEARCH_HIT_FIELDS,
    },
    "run_log": {
        "run_id": "bigint",
        "step_name": "string",
        **_fields_of_type("timestamp_ltz", "start_time", "end_time"),
        "duration_seconds": "double",
        **_fields_of_type("bigint", "total", "created", "updated", "errors"),
        "success": "boolean",
    },
    "pages": {"page_id": "bigint", **_fields_of_type("string", "url", "html")},
}

_CONTACT_COLUMNS = {
    f"{role}_contact_{attribute}": "string"
    for role in ("site", "main", "billing")
    for attribute in ("name", "email", "phone")
}

# Columns written by the jobs. Targets are edited manually and their columns may differ, so reads infer the schema.
TARGET_SCHEMAS = {
    "target_jobs": {
        "record_id": "bigint",
        **_fields_of_type(
            "string",
            "job_number",
            "customer_name",
            "description",
            "job_type",
            "job_status",
            "site_address",
        ),
        "created_date": "date",
        **_fields_of_type("string", "suburb", "city", "billing_address"),
        **_CONTACT_COLUMNS,
        "detailed_description": "string",
        "customer_id": "bigint",
        "has_active_works_order": "boolean",
    },
    "target_invoices": {
        "record_id": "bigint",
        **_fields_of_type(
            "string", "invoice_number", "invoice_reference", "job_number", "job_status"
        ),
        **_fields_of_type("string", "site_address", "customer_name"),
        **_fields_of_type(MONEY_TYPE, "amount_paid", "total"),
        "invoice_status": "string",
        **_fields_of_type("date", "invoice_date", "due_date", "creation_date"),
        **_fields_of_type(
            "string", "first_name", "last_name", "customer_email", "payer_label"
        ),
        "done": "boolean",
        **_fields_of_type("string", "credit_note", "description"),
        **_CONTACT_COLUMNS,
    },
    "master_list": {
        "record_id": "bigint",
        **_fields_of_type(
            "string", "job_number", "customer_name", "site_address", "billing_address"
        ),
        **_CONTACT_COLUMNS,
        "invoice_number": "string",
        "last_modified": "timestamp_ltz",
    },
}
