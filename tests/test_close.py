"""End-to-end tests for the close: published outputs, input validation and reconciliation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from finclose.catalogue import get_reference_sql
from finclose.cli import main
from finclose.conventions import CLOSE_DATE
from finclose.functions.periods import DateRange
from finclose.operators.journal import DuplicateAccountError
from finclose.operators.summary import (
    ReconciliationError,
    require_reconciled,
    reconcile_reports,
)
from finclose.plans import close, products, reports
from finclose.plans.bookkeeping import uncleared_item_ageing
from finclose.plans.deliveries import close_deliveries, require_matching_control_totals
from finclose.plans.inputs import load_ar, load_gl
from finclose.plans.panels import account_balance_panel
from finclose.sources.schemas import ACCOUNTS, INVOICES, JOURNAL, POSTING_FIELDS
from finclose.sources.tables import MissingColumnError, load
from tests.support import (
    assert_same_rows,
    write_input_file,
    connect_duckdb,
    frame,
    make_records,
    collect_tuples,
)


@pytest.fixture
def tiny_books(tmp_path) -> str:
    write_input_file(
        tmp_path / "in", JOURNAL, [{"doc_no": "1", "gl_account": "4", "amount_lc": 5}]
    )
    write_input_file(
        tmp_path / "in",
        INVOICES,
        [{"invoice_no": "A", "due_date": "2024-01-31", "invoice_amt": 7}],
    )
    return write_input_file(
        tmp_path / "in", ACCOUNTS, [{"gl_account": "4", "gl_desc": "Sales"}]
    )


@pytest.mark.parametrize(
    "job", [close.period_close, close.fiscal_year_close, products.trial_balance]
)
def test_duplicate_account_fails_before_writing_output(
    spark, tiny_books, tmp_path, job
):
    write_input_file(
        tiny_books, ACCOUNTS, [{"gl_account": "4", "gl_desc": "Sales again"}]
    )
    with pytest.raises(DuplicateAccountError, match="'4'"):
        job(spark, tiny_books, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [reports.revenue_postings, account_balance_panel, uncleared_item_ageing]
)
def test_report_rejects_duplicate_accounts_to_avoid_double_counting(
    spark, tiny_books, job
):
    with pytest.raises(DuplicateAccountError, match="'4'"):
        job(
            spark,
            write_input_file(
                tiny_books, ACCOUNTS, [{"gl_account": "4", "gl_desc": "Sales again"}]
            ),
        )


def test_fiscal_years_are_closed_and_rerun_independently(spark, tiny_books, tmp_path):
    sales = make_records(
        "doc_no post_date amount_lc",
        ("2", "2023-12-31", 30),
        ("3", "2024-01-01", 40),
        gl_account="4",
    )
    write_input_file(tiny_books, JOURNAL, sales)
    write_input_file(
        tiny_books,
        INVOICES,
        [{"invoice_no": "B", "post_date": "2023-11-01", "due_date": "2023-12-01"}],
    )
    out_dir = tmp_path / "out"

    def read_output_column(year: int, product: str, column: str) -> list[str]:
        return [
            row[column]
            for row in spark.read.csv(
                f"{out_dir}/FY{year}/{product}", header=True
            ).collect()
        ]

    kpis_df = close.fiscal_year_close(spark, tiny_books, str(out_dir)).select(
        "fiscal_year", "net_profit"
    )
    assert dict(collect_tuples(kpis_df)) == {2023: 30, 2024: 40, None: 5}
    assert {
        year_dir.name: len(list(year_dir.iterdir())) for year_dir in out_dir.iterdir()
    } == {"FY2023": 19, "FY2024": 19}
    assert read_output_column(2023, "DP_AR_Ageing", "overdue_days") == ["30"]
    prior_year_files = set((out_dir / "FY2023").rglob("*"))

    main(
        [
            "fiscal_year_close",
            write_input_file(tiny_books, JOURNAL, sales),
            "--output-dir",
            str(out_dir),
            "--years",
            "2024",
        ]
    )
    assert [
        read_output_column(year, "DP_Trial_Balance", "balance") for year in (2023, 2024)
    ] == [["30.00"], ["80.00"]]
    assert set((out_dir / "FY2023").rglob("*")) == prior_year_files


def test_date_range_filter_matches_yearly_kpis_and_is_pushed_down(
    spark, sample_books, capsys
):
    kpis_df = reports.executive_kpis(
        spark, sample_books, posted=DateRange.parse("2023-01-01..2023-12-31")
    )
    with connect_duckdb(sample_books) as connection:
        expected = (
            connection.sql(get_reference_sql(close.fiscal_year_close))
            .filter("fiscal_year = 2023")
            .fetchall()
        )
    assert_same_rows(collect_tuples(kpis_df), [row[1:] for row in expected])
    reports.ledger_totals(spark, sample_books, posted=DateRange.parse("2023")).explain(
        "formatted"
    )
    assert (
        "GreaterThanOrEqual(post_date,2023-01-01), LessThanOrEqual(post_date,2023-12-31)"
        in capsys.readouterr().out
    )


def test_close_deliveries_reconciles_source_files_with_fact_tables(spark, tmp_path):
    # Synthetic input with mixed line endings (CRLF, CR and LF) and an unterminated quote.
    files = {
        "journal/a.csv": f'{",".join(POSTING_FIELDS)}\r\n1,2024-03-01,4,,,10.5,,\r2,"broken\n3,2024-01-09,6,,,-4,,\n',
        "journal/old/a.csv": "4,2024-02-30,4,,,1,,\n",
        "journal/header.csv": ",".join(POSTING_FIELDS),
        "invoices/b.csv": "A,,2024-12-01,EAST,7,OPEN\n" * 2,
        "chart.csv": "gl_account,gl_desc\n4,Sales\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    *input_paths, out_dir = (
        str(tmp_path / name) for name in ("journal", "invoices", "chart.csv", "out")
    )
    main(["close_deliveries", *input_paths, "--output-dir", out_dir])
    report_df = close_deliveries(spark, *input_paths, out_dir)
    assert collect_tuples(report_df) == [
        ("invoice", "b.csv", 2, 0, 14, None, None),
        ("journal", "a.csv", 2, 1, 6.5, date(2024, 1, 9), date(2024, 3, 1)),
        ("journal", "old/a.csv", 0, 1, 0, None, None),
    ]
    fact_df = spark.read.csv(f"{out_dir}/DP_GL_Journal_Entries", header=True).select(
        "gl_desc", "company_code", "currency"
    )
    assert_same_rows(
        collect_tuples(fact_df), [("Sales", "1000", "INR"), (None, "1000", "INR")]
    )
    with pytest.raises(ReconciliationError, match="invoice: accepted 2 lines"):
        require_matching_control_totals(
            report_df,
            spark.sql(
                "VALUES ('DP_GL_Journal_Entries', 2, 6.5), ('DP_AR_Ageing', 1, 14)"
            ),
        )


def test_missing_column_fails_before_writing_output(spark, tiny_books, tmp_path):
    frame(spark, INVOICES, []).drop("status").write.parquet(
        f"{tiny_books}/invoices.parquet", mode="overwrite"
    )
    with pytest.raises(MissingColumnError, match="status"):
        close.period_close(spark, tiny_books, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reconciliation_detects_one_cent_difference(spark, tiny_books):
    gl_df = load_gl(spark, tiny_books)
    ar_df = load_ar(spark, tiny_books, CLOSE_DATE)
    report_dfs = close.CloseTotals.of(
        gl_df, ar_df, load(spark, tiny_books, ACCOUNTS)
    ).reports()
    report_dfs["trial_balance"] = report_dfs["trial_balance"].withColumn(
        "balance", F.expr("balance + 0.01")
    )
    with pytest.raises(
        ReconciliationError, match="net_periods_vs_accounts: 5.00 against 5.01"
    ):
        require_reconciled(reconcile_reports(report_dfs))


def test_fact_views_support_ad_hoc_sql(spark, tiny_books):
    query = "SELECT gl_desc, (SELECT max(overdue_days) FROM AR_FACT) FROM GL_FACT"
    assert collect_tuples(
        reports.sql_fact_views(spark, tiny_books, sql=query, as_of=date(2024, 2, 2))
    ) == [("Sales", 2)]
    assert (
        len(spark.table("gl_fact").columns),
        len(spark.table("ar_fact").columns),
    ) == (17, 8)


def test_cli_forwards_options_and_saves_result(spark, tiny_books, tmp_path, capsys):
    out_dir = str(tmp_path / "out")
    main(
        [
            "invoice_fact",
            tiny_books,
            "--output-dir",
            out_dir,
            "--as-of",
            "2024-03-01",
            "--save-result",
            out_dir,
        ]
    )
    assert (
        spark.read.parquet(f"{out_dir}/invoice_fact_result").first().overdue_days == 30
    )
    assert list((tmp_path / "out" / "DP_AR_Ageing").glob("*.csv"))
    assert "overdue_days" in capsys.readouterr().out
