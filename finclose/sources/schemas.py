"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from finclose.functions.money import AMOUNT, RATE


@dataclass(frozen=True)
class TableSpec:
    """An input table's schema: required columns, plus optional columns that only some jobs need."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """All column names mapped to their data types."""
        return {**self.required, **self.optional}

    @property
    def file_name(self) -> str:
        """The table's file or directory name within the input directory."""
        return f"{self.name}.parquet"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and data types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )


POSTING_FIELDS = {
    "doc_no": "string",
    "post_date": "date",
    "gl_account": "string",
    "cost_centre": "string",
    "profit_centre": "string",
    "amount_lc": AMOUNT,
    "doc_type": "string",
    "cleared": "string",
}
INVOICE_FIELDS = {
    "invoice_no": "string",
    "post_date": "date",
    "due_date": "date",
    "profit_centre": "string",
    "invoice_amt": AMOUNT,
    "status": "string",
}
_EXTRACT_FIELDS = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

JOURNAL = TableSpec(
    "journal_entries",
    POSTING_FIELDS,
    optional={
        "company_code": "string",
        "currency": "string",
        "invoice_no": "string",
        "corrects_doc_no": "string",
        "line_text": "string",
        "entered_at": "timestamp_ntz",
    },
)
INVOICES = TableSpec(
    "invoices", INVOICE_FIELDS, optional={"customer_id": "bigint", "paid_date": "date"}
)
INVOICE_CHANGES = TableSpec(
    "invoice_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **INVOICES.columns,
    },
)
FEEDER_POSTINGS = TableSpec(
    "feeder_postings", {"delivery_id": "bigint", **POSTING_FIELDS}
)
JOURNAL_EXTRACT = TableSpec("journal_extract", _EXTRACT_FIELDS)
INVOICE_EXTRACT = TableSpec("invoice_extract", _EXTRACT_FIELDS)
PLAN_LINES = TableSpec(
    "plan_lines",
    {"plan_month": "date", "cost_centre": "string", "plan_amt": AMOUNT},
    optional={"plan_line_id": "bigint", "gl_account": "string"},
)
ACCOUNTS = TableSpec("gl_accounts", {"gl_account": "string", "gl_desc": "string"})
COST_CENTRES = TableSpec(
    "cost_centres",
    {"cost_centre": "string", "parent_centre": "string"},
    optional={"centre_name": "string"},
)
ALLOCATION_RULES = TableSpec(
    "allocation_rules",
    {"sender_centre": "string", "receiver_centre": "string", "weight": "int"},
    optional={"rule_id": "bigint"},
)
GROUP_POSTINGS = TableSpec(
    "group_postings",
    {
        "posting_id": "bigint",
        "post_date": "date",
        "company_code": "string",
        "partner_company": "string",
        "trade_id": "bigint",
        "gl_account": "string",
        "currency": "string",
        "amount_dc": AMOUNT,
        "cleared": "string",
    },
)
EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    {"rate_id": "bigint", "currency": "string", "rate_date": "date", "rate": RATE},
)
PAYMENTS = TableSpec(
    "incoming_payments",
    {
        "payment_id": "bigint",
        "customer_id": "bigint",
        "received_date": "date",
        "payment_amt": AMOUNT,
    },
)
