"""Synthetic accounting data covering the edge cases that the input contract allows.

Values are sampled from very short lists to produce many ties, equal amounts and hot keys.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from finclose.sources import schemas
from tests.support import TABLES, write_input_file

ACCOUNTS = (
    ["400000"] * 5
    + ["600000"] * 5
    + ["410000", "610000", "150000", "4", "", " 400000", "ünknown", None]
)
COST_CENTRES = ["HQ"] * 4 + [
    "IT",
    "HR",
    "SALES",
    "LOOP1",
    "it",
    "IT ",
    "",
    "\U0001f4ce",
    "Ａ",
    None,
]
PROFIT_CENTRES = ["EAST"] * 4 + ["WEST", 'a,"b"\nc', " EAST", "", None]
AMOUNTS = ["100", "-100"] * 4 + [
    "0",
    "0.07",
    "-0.01",
    "250.50",
    "-799",
    "50000",
    "-1250.25",
    None,
]
HUGE_AMOUNTS = ["9999999999999999.99", "-9999999999999999.99", "-1234567890123456.78"]
DAYS = [
    date(2021, 9, 30),
    date(2023, 3, 12),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
]
DAYS += [
    date(2024, 3, 7),
    date(2024, 3, 8),
    date(2024, 3, 10),
    date(2024, 7, 1),
    date(2024, 9, 30),
]
DAYS += [
    date(2024, 11, 1),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 2),
    None,
]
COMPANIES = ["1000", "2140", "5260"] * 3 + ["9999", "2140 ", None]
CURRENCIES = ["ABC", "ABC", "XYZ", "XYZ", "INR", "abc", "", None]
STATUSES = ["PAID"] * 3 + [
    "OPEN",
    "OPEN",
    "OVERDUE",
    "OVERDUE",
    "paid",
    "PAID ",
    "",
    None,
]
CSV_TEXTS = [
    "x",
    "",
    '""',
    " pad ",
    '"a,b"',
    '"say ""hi"""',
    '"two\nlines"',
    "ü\U0001f4ce",
    "#",
    "\\",
] * 6
CSV_TEXTS += ['"open', 'mid"quote', '"a"b', ' "a"', "a\nb", "a,b"]
CSV_VALUES = {
    "string": CSV_TEXTS,
    "date": ["2024-02-29", '"2023-01-31"', "", "1582-10-10"] * 4
    + ["2023-02-29", "2024-3-7", "2024-01-01 ", "x"],
    schemas.AMOUNT: ["-0.5", "0007", "", '"9999999999999999.99"'] * 4
    + ["1.234", "1e5", "5-", ".5", "1" * 17, "١"],
}


def write_edge_case_dataset(dataset_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        schemas.JOURNAL.name: _add_duplicates(
            rng, [_make_posting(rng, i) for i in range(900)]
        ),
        schemas.INVOICES.name: _add_duplicates(
            rng, [_make_invoice(rng, f"AR{i}") for i in range(300)]
        ),
        schemas.INVOICE_CHANGES.name: _add_duplicates(
            rng, [_make_invoice_change(rng, i) for i in range(500)]
        ),
        schemas.FEEDER_POSTINGS.name: _add_duplicates(
            rng, [_make_feeder_posting(rng, i) for i in range(200)]
        ),
        schemas.JOURNAL_EXTRACT.name: _make_extract_lines(rng, schemas.POSTING_FIELDS),
        schemas.INVOICE_EXTRACT.name: _make_extract_lines(rng, schemas.INVOICE_FIELDS),
        schemas.PLAN_LINES.name: [_make_plan_line(rng, i) for i in range(150)],
        schemas.ACCOUNTS.name: _make_chart_of_accounts(),
        schemas.COST_CENTRES.name: _make_cost_centre_hierarchy(),
        schemas.ALLOCATION_RULES.name: [
            _make_allocation_rule(rng, i) for i in range(25)
        ],
        schemas.GROUP_POSTINGS.name: _add_duplicates(
            rng,
            [
                row
                for trade_id in range(300)
                for row in _make_intercompany_pair(rng, trade_id)
            ],
        ),
        schemas.EXCHANGE_RATES.name: [
            _make_exchange_rate(rng, i) for i in rng.sample(range(60), 60)
        ],
        schemas.PAYMENTS.name: _add_duplicates(
            rng, [_make_payment(rng, i) for i in range(400)]
        ),
    }
    for table in TABLES:
        write_input_file(dataset_dir, table, rows_by_table[table.name])
    return str(dataset_dir)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _make_doc_no(index: int) -> str:
    """Return a document number from a sequence with gaps; some are zero-padded, outliers, too long or non-numeric."""
    edge_cases = {
        1: f"00{index * 3 - 3}",
        2: f"X{index}",
        3: f"{index}\n",
        4: str(index**6),
        5: f"{index:019}",
    }
    return edge_cases.get(index % 25, str(index * 3)) if index > 25 else str(index)


def _random_amount(rng: random.Random):
    if rng.random() < 0.01:
        return rng.choice(HUGE_AMOUNTS)
    return (
        rng.choice(AMOUNTS)
        if rng.random() < 0.6
        else Decimal(rng.randint(-40000, 60000)) / 100
    )


def _random_offset_date(
    rng: random.Random, base_date: date | None, offsets: list[int | None]
) -> date | None:
    offset = rng.choice(offsets)
    return (
        None
        if offset is None
        else (base_date or date(2024, 6, 1)) + timedelta(days=offset)
    )


def _make_base_posting(rng: random.Random, doc_no: str) -> dict:
    return {
        "doc_no": doc_no,
        "post_date": rng.choice(DAYS),
        "gl_account": rng.choice(ACCOUNTS),
        "cost_centre": rng.choice(COST_CENTRES),
        "profit_centre": rng.choice(PROFIT_CENTRES),
        "amount_lc": _random_amount(rng),
        "doc_type": rng.choice(["SA", "SA", "DR", "KR", "AB", "sa", "", None]),
        "cleared": rng.choice(["N", "N", "N", "Y", "Y", "n", None]),
    }


def _make_posting(rng: random.Random, index: int) -> dict:
    posting = _make_base_posting(rng, _make_doc_no(index))
    entry_date = _random_offset_date(rng, posting["post_date"], [-1, 0, 0, 5, 6, 40])
    return posting | {
        "company_code": rng.choice(["1000", "2000", "0100", "", None]),
        "currency": rng.choice(["INR", "", None]),
        "invoice_no": rng.choice(
            [None, "AR0", f"AR{rng.randrange(330)}", f"AR{rng.randrange(40)}"]
        ),
        "corrects_doc_no": rng.choice(
            [None] * 5
            + ["gone"]
            + [_make_doc_no(index + offset) for offset in (-1, -1, 0, 1)]
        ),
        "line_text": rng.choice([None, "", "Rent", 'a "b"\r\nc', "Größe " * 500]),
        "entered_at": datetime.combine(
            entry_date, rng.choice([time(), time(2, 30), time(6), time.max])
        ),
    }


def _make_invoice(rng: random.Random, invoice_no: str) -> dict:
    post_date = rng.choice(DAYS)
    due_date = _random_offset_date(rng, post_date, [-1, 0, 29, 30, 31, 60, None])
    return {
        "invoice_no": invoice_no,
        "post_date": post_date,
        "due_date": due_date,
        "profit_centre": rng.choice(PROFIT_CENTRES),
        "invoice_amt": _random_amount(rng),
        "status": rng.choice(STATUSES),
        "customer_id": rng.choice([1, None, rng.randrange(60), rng.randrange(60)]),
        "paid_date": _random_offset_date(
            rng, due_date, [-70, 0, 1, 30, 31, 200, None, None]
        ),
    }


def _make_invoice_change(rng: random.Random, change_id: int) -> dict:
    invoice_no = rng.choice(
        ["AR0", f"AR{rng.randrange(330)}", f"AR{rng.randrange(290, 310)}"]
    )
    change_type = rng.choice("UUUIDd")
    changed_at = datetime(
        2025, rng.randint(1, 3), 9, 2, 30, microsecond=rng.randrange(3)
    )
    fields = (
        {"invoice_no": invoice_no}
        if change_type == "D"
        else _make_invoice(rng, invoice_no)
    )
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        **fields,
    }


def _make_feeder_posting(rng: random.Random, delivery_id: int) -> dict:
    return {
        "delivery_id": delivery_id,
        **_make_base_posting(rng, _make_doc_no(rng.randrange(850, 950))),
    }


def _make_plan_line(rng: random.Random, plan_line_id: int) -> dict:
    return {
        "plan_line_id": plan_line_id,
        "plan_month": rng.choice(DAYS),
        "cost_centre": rng.choice(COST_CENTRES),
        "plan_amt": _random_amount(rng),
    }


def _make_allocation_rule(rng: random.Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "sender_centre": rng.choice(["IT", "HR", "IDLE", ""]),
        "receiver_centre": rng.choice(["IT", "HR", "SALES", "NEW", None]),
        "weight": rng.choice([1, 2, 30, 2**31 - 1, 0, -5, None]),
    }


def _make_intercompany_pair(rng: random.Random, trade_id: int) -> list[dict]:
    """Return a posting and its offsetting counterparty posting, with at most one mismatched field."""

    def make_posting_fields() -> dict:
        return {
            "post_date": rng.choice(DAYS),
            "company_code": rng.choice(COMPANIES),
            "partner_company": rng.choice(COMPANIES),
            "trade_id": rng.choice([trade_id, trade_id, 0, None]),
            "gl_account": rng.choice(ACCOUNTS),
            "currency": rng.choice(CURRENCIES),
            "amount_dc": _random_amount(rng),
            "cleared": rng.choice(["N", "N", "N", "Y", "n", None]),
        }

    seller = make_posting_fields() | {"posting_id": 2 * trade_id}
    buyer_overrides = {
        "posting_id": 2 * trade_id + 1,
        "company_code": seller["partner_company"],
        "partner_company": seller["company_code"],
        "amount_dc": -Decimal(seller["amount_dc"] or 0),
    }
    return [
        seller,
        seller
        | buyer_overrides
        | dict(rng.sample(list(make_posting_fields().items()), rng.randrange(2))),
    ]


def _make_exchange_rate(rng: random.Random, rate_id: int) -> dict:
    rate = rng.choice(
        [
            "0.5",
            "1.5",
            "0.25",
            "83.123457",
            "0.000001",
            "999999.999999",
            "0",
            "-2",
            None,
        ]
    )
    return {
        "rate_id": rate_id,
        "currency": rng.choice(CURRENCIES),
        "rate_date": rng.choice(DAYS[2:]),
        "rate": rate,
    }


def _make_payment(rng: random.Random, payment_id: int) -> dict:
    return {
        "payment_id": payment_id,
        "customer_id": rng.choice([1, 1, None, rng.randrange(70)]),
        "received_date": _random_offset_date(
            rng, rng.choice(DAYS), [-3, 0, 0, 1, 4, 30, None]
        ),
        "payment_amt": _random_amount(rng),
    }


def _make_extract_lines(rng: random.Random, fields: dict[str, str]) -> list[dict]:
    lines = [
        ",".join(rng.choice(CSV_VALUES[data_type]) for data_type in fields.values())
        for _ in range(400)
    ]
    lines += [
        ",".join(fields),
        ",".join(fields).upper(),
        "",
        " ",
        None,
        "a;b",
        "," * (len(fields) - 1),
    ]
    return [
        {"line_id": line_id, "file_name": "a.csv", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]


def _make_chart_of_accounts() -> list[dict]:
    descriptions = {
        "400000": "Sales – home",
        "410000": None,
        "600000": ' Pay, "net"\r\n\\ ',
        "610000": "",
        "9": "x",
    }
    return [
        {"gl_account": account, "gl_desc": description}
        for account, description in descriptions.items()
    ]


def _make_cost_centre_hierarchy() -> list[dict]:
    parents = {
        "HQ": None,
        "IT": "D8",
        "HR": "IT",
        "D0": "HQ",
        "SALES": "LOOP1",
        "": "",
        "it": "UNLISTED",
    }
    parents |= {f"D{level}": f"D{level - 1}" for level in range(1, 9)}
    parents |= {"LOOP1": "LOOP2", "LOOP2": "LOOP3", "LOOP3": "LOOP1"}
    return [
        {"cost_centre": centre, "parent_centre": parent}
        for centre, parent in parents.items()
    ]
