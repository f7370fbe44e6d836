"""Helpers for building small input folders. All names, addresses and numbers in the tests are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fieldledger.sources.schemas import SOURCE_SCHEMAS, TARGET_SCHEMAS, to_ddl

ALL_SCHEMAS = SOURCE_SCHEMAS | TARGET_SCHEMAS

_file_counter = itertools.count()


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after the default run time."""
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes)


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(to_ddl(ALL_SCHEMAS[table])))


def add_input_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table. By default, row IDs and arrival order follow the list order."""
    defaults = {"fetched_at": at(-60), "team_id": 1, "crawl_id": 1}
    numbered_rows = [
        defaults | {"row_id": index, "record_id": index} | row
        for index, row in enumerate(rows, 1)
    ]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, arrow_schema(table)),
        table_dir / "_arriving",
    )
    (table_dir / "_arriving").rename(table_dir / f"{next(_file_counter):06d}.parquet")


def write_input(folder: Path, **tables: list[dict]) -> str:
    for table in ALL_SCHEMAS:
        add_input_file(folder, table, tables.pop(table, []))
    assert not tables
    return str(folder)


def make_response(endpoint: str, body: object, **columns: object) -> dict:
    """Build an `api_responses` row. The body is serialized as JSON unless it is a string or None."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, default=float)
    )
    return {"endpoint": endpoint, "body": text} | columns


def make_job_page(
    *jobs: dict, page_no: int = 1, total_pages: int | None = 1, **columns: object
) -> dict:
    return make_response(
        "active_jobs",
        {"value": jobs, "paging": {"total_pages": total_pages}},
        page_no=page_no,
        **columns,
    )


def board(section: str = "pending", **params: list) -> dict:
    stages = {"stage": {"sections": {section: {"params": params}}}}
    return make_response(
        "status_board", {"result": "success", "value": {"active": stages}}
    )


def make_document(
    job_id: int, extra_payload: dict | None = None, **job: object
) -> dict:
    """Build a successful `job_details` row. `extra_payload` holds the payload fields outside the job."""
    return {
        "job_id": job_id,
        "api_result": "success",
        "payload": {"job_card": {"job": job}} | (extra_payload or {}),
    }


def make_contact(*items: tuple[str, str | None], **fields: object) -> dict:
    return fields | {
        "contact_items": [
            {"contact_type": contact_type, "contact_val": value}
            for contact_type, value in items
        ]
    }


def collect_sorted_rows(table: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = [tuple(row.values()) for row in table.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]
