"""Tests that cash application and bank reconciliation match sequential, item-by-item processing."""

import random
from collections import defaultdict
from datetime import date

import pytest

from finclose.plans import cash
from finclose.sources.schemas import INVOICES, PAYMENTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_file,
    make_records,
    read_input_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def crowded_books(tmp_path_factory) -> str:
    """Write a synthetic dataset skewed towards one customer, with few distinct amounts and dates."""
    rng = random.Random(3)
    input_dir = tmp_path_factory.mktemp("crowded_books")

    def generate_item(index: int, day_offsets: list[int]) -> tuple:
        return (
            rng.choice([1, 1, index % 40]),
            date.fromordinal(738_900 + rng.choice(day_offsets)),
            rng.choice([1, 2, 3]),
        )

    payments = [(i, *generate_item(i, [0, 1, 5, 9, 9, 20, 30, 31])) for i in range(900)]
    invoices = [
        (str(i), *generate_item(i, [1, 2, 4, 9, 13, 17, 20, 23, 34]))
        for i in range(900)
    ]
    write_input_file(
        input_dir,
        PAYMENTS,
        make_records("payment_id customer_id received_date payment_amt", *payments),
    )
    fields = "invoice_no customer_id paid_date invoice_amt"
    return write_input_file(
        input_dir, INVOICES, make_records(fields, *invoices, post_date="2024-01-20")
    )


def reference_reconciliation(input_dir: str) -> list[tuple]:
    def read_distinct_rows(table, *fields: str) -> set[tuple]:
        return {
            tuple(row[name] for name in fields)
            for row in read_input_rows(input_dir, table)
        }

    payments = read_distinct_rows(
        PAYMENTS, "customer_id", "received_date", "payment_id", "payment_amt"
    )
    invoices = {
        row
        for row in read_distinct_rows(
            INVOICES, "customer_id", "paid_date", "invoice_no", "invoice_amt"
        )
        if row[1]
    }
    candidates, rows = defaultdict(list), []
    for invoice in sorted(row for row in invoices if None not in row):
        candidates[invoice[0], invoice[3]].append(invoice)
    for payment in sorted(row for row in payments if None not in row):
        customer_id, received_date, payment_id, amount = payment
        for invoice in candidates[customer_id, amount]:
            if invoice in invoices and abs((invoice[1] - received_date).days) <= 3:
                rows.append(
                    (
                        payment_id,
                        invoice[2],
                        customer_id,
                        "matched",
                        received_date,
                        amount,
                        invoice[1],
                        amount,
                    )
                )
                payments.remove(payment)
                invoices.remove(invoice)
                break

    def sum_by_customer_day(items: set) -> set:
        totals = defaultdict(int)
        for customer_id, day, _, amount in (item for item in items if None not in item):
            totals[customer_id, day] += amount
        return set(totals.items())

    balanced_days = dict(sum_by_customer_day(payments) & sum_by_customer_day(invoices))

    def classify(item: tuple, default: str) -> str:
        return (
            "day_total" if None not in item and item[:2] in balanced_days else default
        )

    rows += [
        (
            row[2],
            None,
            row[0],
            classify(row, "not_recorded"),
            row[1],
            row[3],
            None,
            None,
        )
        for row in payments
    ]
    return rows + [
        (
            None,
            row[2],
            row[0],
            classify(row, "not_received"),
            None,
            None,
            row[1],
            row[3],
        )
        for row in invoices
    ]


@pytest.mark.parametrize("books", ["sample_books", "awkward_books"])
def test_reconciliation_matches_reference_implementation(spark, request, books):
    books = request.getfixturevalue(books)
    assert_same_rows(
        collect_tuples(cash.bank_reconciliation(spark, books)),
        reference_reconciliation(books),
    )


def test_handles_skewed_customer_spanning_multiple_partitions(
    spark, crowded_books, without_broadcasts
):
    expected = reference_reconciliation(crowded_books)
    assert len({row[3] for row in expected}) == 4
    assert_same_rows(
        collect_tuples(cash.bank_reconciliation(spark, crowded_books)), expected
    )
    assert_matches_sql(
        cash.cash_application,
        cash.cash_application(spark, crowded_books),
        crowded_books,
    )


def test_applies_overpayment_to_later_invoice_and_quarantines_invalid_payments(
    spark, tmp_path
):
    jan_1 = date(2024, 1, 1)
    feb_1 = date(2024, 2, 1)
    mar_1 = date(2024, 3, 1)
    payments = [
        (1, 7, feb_1, 130),
        (2, 7, feb_1, 50),
        (3, None, None, 1),
        (4, 7, None, 1),
        (5, 7, mar_1, 0),
    ] * 2
    input_dir = write_input_file(
        tmp_path / "in",
        PAYMENTS,
        make_records("payment_id customer_id received_date payment_amt", *payments),
    )
    invoices = [("B", 7, jan_1, 100), ("A", 7, mar_1, 60), ("C", 8, jan_1, 5)]
    write_input_file(
        input_dir,
        INVOICES,
        make_records("invoice_no customer_id post_date invoice_amt", *invoices),
    )
    expected = [
        (7, 1, "B", "applied", 100, feb_1),
        (7, 1, "A", "applied", 30, mar_1),
        (7, 2, "A", "applied", 30, mar_1),
    ]
    expected += [(7, 2, None, "on_account", 20, None), (8, None, "C", "open", 5, None)]
    assert_same_rows(
        collect_tuples(cash.cash_application(spark, input_dir, str(tmp_path / "out"))),
        expected,
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "payments_set_aside")
    ).select("payment_id", "reason")
    assert_same_rows(
        collect_tuples(quarantined_df),
        [(3, "missing_customer"), (4, "missing_date"), (5, "amount_not_positive")],
    )
