"""Hand-calculated tests for currency translation, revaluation, intercompany matching and consolidation."""

from datetime import date
from decimal import Decimal

import pytest

from finclose.plans import group
from finclose.sources.schemas import EXCHANGE_RATES, GROUP_POSTINGS, JOURNAL
from tests.support import (
    assert_same_rows,
    write_input_file,
    make_records,
    collect_tuples,
)

# Rates for a fictional currency. The second quote supersedes the first, and the zero rate is invalid.
RATE_QUOTES = [
    (1, "2024-03-01", 9),
    (2, "2024-03-01", "0.5"),
    (3, "2024-03-05", 0),
    (4, "2024-06-01", 2),
]


@pytest.fixture
def books(tmp_path) -> str:
    return write_input_file(
        tmp_path / "in",
        EXCHANGE_RATES,
        make_records("rate_id rate_date rate", *RATE_QUOTES, currency="ABC"),
    )


def test_translation_uses_latest_valid_rate_and_rounds_half_even(spark, books):
    postings = [
        (1, "2024-02-29", "ABC", 1),
        (2, "2024-03-01", "ABC", "0.05"),
        (3, "2024-05-31", "ABC", "-0.07"),
    ]
    postings += [(4, None, None, 3), (5, "2024-03-01", "abc", 1)]
    write_input_file(
        books,
        GROUP_POSTINGS,
        make_records("posting_id post_date currency amount_dc", *postings * 2),
    )
    translated_df = (
        group.currency_translation(spark, books)
        .orderBy("posting_id")
        .select("rate_date", "group_amt")
    )
    rate_date = date(2024, 3, 1)
    expected = [
        (None, None),
        (rate_date, Decimal("0.02")),
        (rate_date, Decimal("-0.04")),
        (None, 3),
        (None, None),
    ]
    assert collect_tuples(translated_df) == expected


@pytest.mark.parametrize(
    ("as_of", "closing_value"), [(date(2024, 5, 31), 30), (date(2024, 6, 1), 120)]
)
def test_revalues_open_items_at_as_of_date_rate(spark, books, as_of, closing_value):
    items = [
        (1, "2024-03-02", 100, "N"),
        (2, "2024-04-02", -40, "N"),
        (3, "2024-03-02", 9, "Y"),
    ]
    items += [(4, "2024-01-02", 9, "N"), (5, "2024-06-02", 9, "N")]
    write_input_file(
        books,
        GROUP_POSTINGS,
        make_records("posting_id post_date amount_dc cleared", *items, currency="ABC"),
    )
    revalued_df = group.foreign_currency_revaluation(spark, books, as_of=as_of)
    assert collect_tuples(revalued_df) == [
        ("1000", "ABC", None, 2, 1, 60, 30, closing_value, closing_value - 30)
    ]


def test_eliminates_only_matches_that_net_to_zero_in_every_period(
    spark, books, tmp_path, without_broadcasts
):
    fields = "posting_id trade_id post_date amount_dc"
    march = "2024-03-31"
    april = "2024-04-01"
    sales = [
        (1, 7, march, 100),
        (2, 8, march, 50),
        (3, 9, march, 20),
        (4, None, march, 5),
        (5, None, march, 6),
    ]
    purchases = [
        (11, 7, march, -60),
        (12, 7, march, -40),
        (13, 8, april, -50),
        (14, 9, march, -2),
        (15, None, march, -5),
    ]
    write_input_file(
        books, GROUP_POSTINGS, make_records(fields, *sales, partner_company="2140")
    )
    write_input_file(
        books,
        GROUP_POSTINGS,
        make_records(
            fields, *purchases * 2, company_code="2140", partner_company="1000"
        ),
    )
    for _ in range(2):
        findings_df = group.intercompany_elimination(
            spark, books, str(tmp_path / "out")
        )
    expected = [
        (2, "period_differs", 0),
        (3, "amount_differs", 18),
        (5, "one_sided", 6),
    ]
    assert_same_rows(
        collect_tuples(findings_df.select("first_posting_id", "finding", "difference")),
        expected,
    )
    entries_df = spark.read.parquet(
        str(tmp_path / "out" / "elimination_entries")
    ).select("posting_id", "amount_dc")
    assert_same_rows(
        collect_tuples(entries_df), [(1, -100), (11, 60), (12, 40), (4, -5), (15, 5)]
    )


def test_consolidation_retains_intercompany_difference(spark, books, tmp_path):
    fields = "posting_id company_code partner_company gl_account currency amount_dc"
    postings = [
        (1, "A", "B", "4", "ABC", 100),
        (2, "B", "A", "6", None, -48),
        (3, "B", "C", "6", "XYZ", -9),
    ]
    write_input_file(
        books, GROUP_POSTINGS, make_records(fields, *postings, post_date="2024-03-09")
    )
    write_input_file(
        books,
        JOURNAL,
        [
            {
                "doc_no": "1",
                "post_date": "2024-03-09",
                "gl_account": "4",
                "amount_lc": 700,
            }
        ]
        * 2,
    )
    consolidated_df = group.group_consolidation(
        spark, books, str(tmp_path / "out"), companies=("A", "B")
    )
    assert collect_tuples(consolidated_df) == [
        ("P03/2024", "account", "4", 750, -50, 700, 0),
        ("P03/2024", "account", "6", -48, 48, 0, 1),
        ("P03/2024", "difference", None, 0, 2, 2, 0),
    ]
    untranslated_df = spark.read.parquet(
        str(tmp_path / "out" / "untranslated_postings")
    )
    assert collect_tuples(untranslated_df.select("ledger", "document")) == [
        ("group", "3")
    ]
