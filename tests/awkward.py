"""Synthetic tables in which nearly every value is an edge case.

Values are drawn from small pools, so keys repeat, timestamps tie, and null, '', whitespace and zero occur in
every combination. Some JSON is deliberately mistyped, truncated or followed by trailing garbage.
"""

import random
from datetime import date
from decimal import Decimal

import pyarrow as pa

from fieldledger.sources.schemas import INVOICE_JSON_NAMES
from tests.building import arrow_schema, at, make_response

IDS = list(range(1, 41))
JOB_NUMBERS = [f"NW-{n}" for n in IDS] + [
    "7",
    "12",
    "nw-3",
    " NW-4 ",
    "NW-005",
    "NW-",
    "NW-NW-2",
    "NW-" + "9" * 19,
]
INVOICE_NUMBERS = [f"INV-{n}" for n in range(60)] + [
    "WO-NW-1",
    "WO-2",
    "WO-",
    "wo-3",
    " INV-1",
    "inv-2",
    "7",
    "É-1",
]
TIMES = [
    "2025-06-30T23:50:00Z",
    "2025-07-01T11:50:00.000+12:00",
    "2025-07-01 11:50:00",
    "2025-06-30T23:45:00Z",
    "2025-07-01",
    "2025-07-01 12:00:00",
    "2025-06-30T13:00:00-11:00",
    "2025-07-02T00:00:00Z",
    "2025-06-30",
    "2025-06-01T00:00:00Z",
    "2025-05-02T10:00:00.25Z",
    "1969-12-31T23:59:59Z",
    "2025-06-23T12:00:00Z",
    "2025-06-24T11:59:59Z",
    "2025-06-24T12:00:00Z",
    "2025-06-24",
    "2025-06-24 00:00:00",
    "2025-04-06 02:30:00",
    "2024-09-29 02:30:00",
    "2025-05-31T12:00:00Z",
    "2025-02-30",
    "2025-06-30T23:50:00",
    " 2025-06-30",
    "2025-06-30\n",
    "30/06/2025",
    "TBC",
]
STATUSES = [
    "Quote Sent",
    "quote sent",
    " Quote Sent",
    "Quote Rejected",
    "To Price",
    "Active",
    "Inactive",
    "Won",
    "Completed",
    "completed",
    "Incomplete",
    "Invoiced",
    "Paid",
    "PAID",
    "Paid ",
    "Ready to invoice",
    "Archived",
]
NAMES = [
    "Ana",
    "ANA",
    "Ána",
    "Ana Example",
    " Ana  B ",
    'Say "hi", Ltd',
    "line\nbreak",
    "a\r\nb",
    "#1 \\ 🐕",
    "NW-3",
]
ADDRESSES = [
    "1 A St, Hill, Port 0001",
    "1 A St ,  Hill Bay , Port Town, NZ",
    "1 A St, Hill",
    ",,",
    "1 A St,",
    "1 A St Hill Bay Port",
    "Dale Hill",
    "Hill Dale Hill 🐕",
    "🐕 Ō Port",
    " nowhere ",
    "hill",
    "by Hil",
]
PLACES = ["Hill", " Hill Bay", "Dale", "Port", "Port Town ", "Ō", "Bay"]
CONTACT_VALUES = [f"{n}@example.org" for n in range(150)] + [
    f"021 555 0{n:03d}" for n in range(150)
]
CONTACT_VALUES += [" 1@Example.org", "0215550001", "555", "none"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0", "0.01", "-7.5", "100", "120.25", "9999999999999999.99")
]
NUMERIC_STRINGS = [
    "1",
    "0",
    " 1 ",
    "007",
    "-3",
    "12.345",
    "1,500.00",
    "1e3",
    ".5",
    "9" * 19,
    "9" * 16 + ".999",
    "12",
]

# A string field uses the pool of the first key that is a substring of its name.
VALUE_POOLS = {
    "internal_job_id": [str(n) for n in IDS],
    "internal_id": JOB_NUMBERS,
    "job_number": JOB_NUMBERS,
    "search_term": [f"nw-{n}" for n in IDS[:20]],
    "number": INVOICE_NUMBERS,
    "public_id": INVOICE_NUMBERS,
    **dict.fromkeys(("_at", "date", "modified"), TIMES),
    "status": STATUSES,
    "job_type": ["Service & Repair", "Quote", "Maintenance quote", "Other"],
    "description": [
        "Fix gate",
        "INVOICE on completed, bill paid",
        "see 2025-05-01",
        "archived\npayment",
    ],
    "contact_type": ["email", "email", "phone", "phone", "phone_mob", "Email", "fax"],
    "contact_val": CONTACT_VALUES,
    "site_address": ADDRESSES,
    **dict.fromkeys(("suburb", "city"), PLACES),
    **dict.fromkeys(
        ("_id", "budget", "itude", "on_hold", "archived", "deleted"), NUMERIC_STRINGS
    ),
    "api_result": ["success"] * 20 + ["Success", "error"],
    "": NAMES,
}
INVALID_BODIES = [
    None,
    "",
    "<html>Sign in</html>",
    '{"value":[{"id":1',
    '{"value":[]} junk',
    "[1]",
    '{"result":"error"}',
]


class _TestDataGenerator(random.Random):
    def value(self, name: str, data_type: pa.DataType) -> object:
        if self.random() < (
            0.04
            if name in ("payload", "job_card", "job", "api_result", "job_id")
            else 0.22
        ):
            return None
        if pa.types.is_struct(data_type):
            return self.row(data_type)
        if pa.types.is_list(data_type):
            return [
                self.value(name, data_type.value_type)
                for _ in range(self.choice([0, 1, 2, 4]))
            ]
        if pa.types.is_string(data_type):
            pool = next(
                pool for substring, pool in VALUE_POOLS.items() if substring in name
            )
            return self.choice(["", "", " "] if self.random() < 0.12 else pool)
        if pa.types.is_decimal(data_type):
            return self.choice(AMOUNTS[:-1] if data_type.scale > 2 else AMOUNTS)
        if pa.types.is_timestamp(data_type):
            return at(-self.choice([0, 10, 30, 600, 3000, 20_000]))
        if pa.types.is_date(data_type):
            return date(2025, 6, self.randint(1, 3))
        return (
            self.random() < 0.4
            if pa.types.is_boolean(data_type)
            else self.choice([0, 0, -1, *IDS])
        )

    def row(self, fields: pa.Schema | pa.StructType) -> dict:
        return {field.name: self.value(field.name, field.type) for field in fields}

    def table(
        self, name: str, count: int, *non_null_columns: str, copies: bool = False
    ) -> list[dict]:
        """Generate rows with a unique first column, then duplicate some of them if `copies` is set."""
        schema, rows = arrow_schema(name), []
        for key in self.sample(range(1, count + 10), count):
            row = self.row(schema) | {schema.names[0]: key}
            for column in non_null_columns:
                while row[column] is None:
                    row[column] = self.value(column, schema.field(column).type)
            rows.append(row)
        return rows + self.sample(rows, count // 8) if copies else rows

    def sent(self, table: str, json_names: dict[str, str]) -> object:
        """Generate a row as a JSON array element, with some fields omitted and some mistyped."""
        if self.random() < 0.06:
            return self.choice([None, 5, "text", []])
        item = {}
        for name, value in self.row(arrow_schema(table)).items():
            if isinstance(value, Decimal):
                value = self.choice(
                    [float(min(value, 1000)), str(value), "n/a", True, 10.006]
                )
            if name not in ("row_id", "fetched_at") and (
                value is not None or self.random() < 0.3
            ):
                item[json_names.get(name, name)] = value
        return item | self.choice(
            [{}] * 10 + [{"id": "x"}, {"items": "none"}, {"id": [1]}]
        )

    def ids(self) -> object:
        id_list = self.choices(
            [*IDS, 99, None, "3", 4.5, True, [6]], k=self.choice([0, 2, 5])
        )
        return self.choice([id_list] * 6 + ["all", None, {"job_ids": [98]}])

    def sections(self) -> dict:
        return {
            name: {
                "status_name": self.choice([*STATUSES, "", None, 1]),
                "params": {
                    key: self.ids()
                    for key in ("job_ids", "works_order_ids", "customer_invoice_ids")
                },
            }
            for name in self.sample(["to_invoice", "won", "Won", "été"], 2)
        } | self.choice([{}, {"gone": None}, {"bare": {}}])

    def board(self) -> dict:
        nested = {
            "job_type_name": self.choice(NAMES),
            "sections": self.sections(),
            "note": '"job_ids":[97]',
        }
        for _ in range(self.choice([0, 3, 40])):
            nested = {"children": [nested]}
        active = {
            stage: {"sections": self.sections()}
            for stage in self.sample(["a", "B", "c"], 2)
        } | {"none": None}
        return {
            "result": self.choice(["success"] * 4 + ["error"]),
            "value": {"active": active, "saved": nested},
        }

    def mention(self, depth: int = 0) -> dict:
        return {
            "invoice_id": self.choice([None, 0, False, "5", *IDS[:12]]),
            "invoice_number": self.choice([None, None, "", 7, "INV-1"]),
            "job_id": self.choice([None, 1, "2"]),
            "amount": self.choice([None, 5, 1.25, -0.126, "3", 1e30]),
            "parts": [self.mention(depth + 1) for _ in range(2 if depth < 3 else 0)],
        }

    def snapshot(self) -> dict:
        job = {
            "id": self.choice([*range(30, 60), None, "41", 42.5]),
            "internal_id": self.choice([None, "", "NW-1"]),
            "internal_job_id": self.choice([None, 17, "18"]),
            "status_name": self.choice([None, "", "Won"]),
            "site_address": self.choice(
                [
                    None,
                    "",
                    5,
                    {},
                    {"address_1": "1 A St", "address_city": "Port"},
                    *ADDRESSES,
                ]
            ),
        }
        return self.choice(
            [
                job,
                {"value": {"jobCard": {"job": job}}},
                job | {"value": {"jobCard": {"job": None}}},
            ]
        )

    def page(self, endpoint: str) -> dict:
        size = self.choice([0, 3, 3, 3, 5, 5, 5])
        if endpoint == "active_jobs":
            jobs = [self.sent("job_feed", {"job_id": "id"}) for _ in range(size)]
            return {
                "value": jobs,
                "paging": self.choice(
                    [{"total_pages": 3}] * 6 + [{"total_pages": 9}, {}, None]
                ),
            }
        invoices = [self.sent("invoice_feed", INVOICE_JSON_NAMES) for _ in range(size)]
        paging = self.choice(
            [
                {"next_page_url": "/2"},
                {"links": {"next": "/2"}},
                {"meta": {"next_page": 2}},
                {},
            ]
        )
        envelope = {
            "data": None,
            "recordsTotal": self.choice([60, 61, None]),
            "next_page_url": "",
        } | paging
        return envelope | {self.choice(["data", "invoices", "value"]): invoices}

    def responses(self) -> list[dict]:
        invoice_endpoints = [
            "customer_invoices",
            "financials_invoices",
            "finance_invoices",
        ]
        rows = []
        for team in range(3):
            for endpoint in ["active_jobs"] * 3 + invoice_endpoints[team:]:
                crawl_key = {"team_id": team, "crawl_id": len(rows)}
                pages = [1, *self.choices([1, 2, 2, 2, 3, 3, 4, 0, None], k=5)]
                rows += [
                    make_response(
                        endpoint, self.page(endpoint), page_no=page, **crawl_key
                    )
                    for page in pages
                ]
        rows += [
            make_response("status_board", self.board(), team_id=team)
            for team in (0, 0, 1, 1)
        ]
        rows += [
            make_response(
                "financial_data", self.choice([self.mention(), [self.mention()]])
            )
            for _ in range(3)
        ]
        rows += [make_response("job_snapshot", self.snapshot()) for _ in range(40)]
        rows += [
            row | {"body": self.choice(INVALID_BODIES)} for row in self.sample(rows, 30)
        ]
        self.shuffle(rows)
        return [row | {"fetched_at": at(-self.choice([10, 20, 30]))} for row in rows]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    steps = ["active-jobs", "board-jobs", "invoices", "incremental", "contact-backfill"]
    run_log = [
        entry | {"run_id": index // len(steps), "step_name": steps[index % len(steps)]}
        for index, entry in enumerate(generator.table("run_log", 23, "start_time"))
    ]
    # Random data rarely produces a newly billable job or a quote due for a follow-up call, so add them explicitly.
    last_poll = [
        row
        | {
            "row_id": 1000 + job_id,
            "fetched_at": at(0),
            "job_id": job_id,
            "job_status": ("Paid", "Quote Sent")[job_id % 2],
        }
        for job_id, row in enumerate(generator.table("job_feed", 20), 1)
    ]
    # Random data links all invoices into one connected component, so add a standalone unpaid invoice.
    unpaid_invoice = {
        "row_id": 1000,
        "fetched_at": at(0),
        "invoice_number": "OWED-1",
        "total": Decimal(5),
        "job_number": "NW-1",
    }
    cards = generator.table("job_cards", 40, copies=True)
    follow_up_overrides = {
        job_id: {"quote_published_at": "2025-06-23T12:00:00Z"}
        for job_id in range(1, 12)
    }
    return {
        "job_feed": generator.table("job_feed", 260, "fetched_at", copies=True)
        + last_poll,
        "job_details": generator.table("job_details", 70, "fetched_at", "job_id"),
        "api_responses": generator.responses(),
        "invoice_feed": generator.table("invoice_feed", 60, "fetched_at", copies=True)
        + [unpaid_invoice],
        "works_orders": [
            order
            | generator.choice(
                [{}, {"invoices": None}, {"invoice": None, "invoices": None}]
            )
            for order in generator.table("works_orders", 35)
        ]
        * 2,
        "job_cards": [
            card | follow_up_overrides.get(card["job_id"], {}) for card in cards
        ],
        "quote_totals": generator.table("quote_totals", 35, copies=True),
        "job_search_hits": generator.table(
            "job_search_hits", 50, "fetched_at", "search_term"
        ),
        "target_jobs": generator.table("target_jobs", 50),
        "target_invoices": generator.table("target_invoices", 150),
        "master_list": generator.table("master_list", 80),
        "run_log": run_log + run_log[:3],
    }
