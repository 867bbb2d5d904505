"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from finclose.operators import joins
from finclose.plans import (
    auditing,
    bookkeeping,
    group,
    intake,
    management,
    panels,
    reports,
)
from finclose.plans.credit_control import customer_concentration
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (panels.monthly_pnl_panel, {"post_date", "gl_account", "amount_lc"}),
        (panels.profit_centre_panel, {"profit_centre", "gl_account", "amount_lc"}),
        (
            management.year_to_date_pnl,
            {"company_code", "post_date", "gl_account", "amount_lc"},
        ),
        (auditing.document_number_gaps, {"doc_no"}),
        (auditing.monetary_unit_sample, {"doc_no", "gl_account", "amount_lc"}),
        (
            bookkeeping.account_running_balance,
            {"doc_no", "gl_account", "post_date", "amount_lc"},
        ),
    ],
)
def test_journal_is_scanned_once_with_column_pruning(spark, sample_books, job, columns):
    plan = get_executed_plan(job(spark, sample_books))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    assert [set(scan.split(",")) for scan in scans] == [columns]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_revenue_filter_is_pushed_down(spark, sample_books, capsys):
    reports.revenue_postings(spark, sample_books).explain("formatted")
    assert "StringStartsWith(gl_account,4)" in capsys.readouterr().out


def test_duplicate_detection_shuffles_once_without_hot_keys(spark, sample_books):
    assert (
        get_executed_plan(auditing.duplicate_postings(spark, sample_books)).count(
            "Exchange"
        )
        == 1
    )


def test_largest_postings_applies_window_group_limit_before_first_shuffle(
    spark, sample_books
):
    plan = get_executed_plan(auditing.largest_expense_postings(spark, sample_books))
    assert "WindowGroupLimit" in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_small_chart_of_accounts_uses_broadcast_join(spark, sample_books):
    plan = get_executed_plan(reports.revenue_postings(spark, sample_books))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_chart_of_accounts_uses_shuffle_join(
    spark, awkward_books, without_broadcasts
):
    assert "Broadcast" not in get_executed_plan(
        reports.revenue_postings(spark, awkward_books)
    )


def test_hot_and_null_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    spark, without_broadcasts
):
    skewed_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.skew_aware_join(
        skewed_df, lookup_df, "key", spread_by="id", how="left"
    )
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(skewed_df.join(lookup_df, "key", "left")),
    )
    assert re.search(r"hashpartitioning\(key#\w+, _salt", get_executed_plan(joined_df))


@pytest.mark.parametrize(
    "job",
    [
        auditing.correction_chains,
        auditing.posting_outliers,
        management.service_cost_allocation,
        customer_concentration,
        intake.journal_validation,
        group.currency_translation,
    ],
)
def test_job_matches_reference_sql_with_shuffle_joins(
    spark, awkward_books, without_broadcasts, job
):
    assert_matches_sql(job, job(spark, awkward_books), awkward_books)
