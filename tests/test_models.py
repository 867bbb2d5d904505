"""Tests for forecasts, scores and estimates: holdout accuracy, data leakage and invariance."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from finclose.conventions import CLOSE_DATE
from finclose.models import account_coding, anomalies, payments, peer_groups, revenue
from finclose.operators import profiling
from finclose.operators.journal import with_reporting_columns
from finclose.plans import auditing, bookkeeping, credit_control, predictions
from finclose.plans.inputs import load_gl
from finclose.plans.predictions import MID_YEAR, THIRD_QUARTER_END, YEAR_START
from finclose.sources.schemas import ACCOUNTS, INVOICES, JOURNAL
from finclose.sources.tables import load
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    get_executed_plan,
    make_records,
    collect_tuples,
)


@pytest.fixture(params=["sample_books", "awkward_books"])
def books(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def total_absolute_error(rows, prediction_col: str, actual_col: str) -> float:
    return sum(abs(float(row[prediction_col]) - float(row[actual_col])) for row in rows)


def mask_future_payments(invoices_df, cutoff: date):
    masked_paid_date = F.when(F.col("paid_date") <= cutoff, F.col("paid_date"))
    return invoices_df.withColumns(
        {"paid_date": masked_paid_date, "status": F.lit("OPEN")}
    )


def test_revenue_forecast_beats_baseline_without_data_leakage(spark, sample_books):
    gl_df = load_gl(spark, sample_books)
    rows = revenue.revenue_forecast(gl_df, MID_YEAR, 6).collect()
    baseline_error = total_absolute_error(rows, "baseline_revenue", "actual_revenue")
    assert (
        total_absolute_error(rows, "forecast_revenue", "actual_revenue")
        < 0.9 * baseline_error
    )
    point_in_time_df = revenue.revenue_forecast(
        gl_df.where(F.col("post_date") <= MID_YEAR), MID_YEAR, 6
    )
    assert_same_rows(
        [row[:4] for row in point_in_time_df.collect()], [row[:4] for row in rows]
    )


def test_revenue_forecast_is_finite_and_reports_baseline_and_actuals(spark, books):
    forecast_df = predictions.revenue_forecast(spark, books)
    assert all(math.isfinite(row.forecast_revenue) for row in forecast_df.collect())
    expected_sql = """
        SELECT profit_centre, printf('P%02d/2024', ahead),
               coalesce(sum(amount_lc) FILTER (post_date BETWEEN '2024-04-01' AND '2024-06-30'), 0) / 3,
               coalesce(sum(amount_lc) FILTER (year(post_date) = 2024 AND month(post_date) = ahead), 0)
        FROM (SELECT *, unnest(range(7, 13)) AS ahead FROM journal_entries)
        WHERE gl_account LIKE '4%' AND profit_centre IS NOT NULL
        GROUP BY 1, 2 HAVING min(post_date) <= '2024-06-30'"""
    assert_same_rows(
        collect_tuples(forecast_df.drop("forecast_revenue")),
        query_duckdb(books, expected_sql),
    )


def test_revenue_forecast_extrapolates_trend_and_seasonality_for_open_centres_only(
    spark,
):
    def monthly_sales(month: int) -> float:
        return 1000 * 1.2 ** (month / 12) * (2 if month % 12 == 11 else 1)

    postings = [
        {
            "gl_account": "4",
            "profit_centre": centre,
            "amount_lc": round(monthly_sales(month), 2),
        }
        | {"post_date": date(2022 + month // 12, month % 12 + 1, 1)}
        for centre, month_count in {"open": 30, "closed": 24}.items()
        for month in range(month_count)
    ]
    forecast_df = revenue.revenue_forecast(
        with_reporting_columns(frame(spark, JOURNAL, postings)), MID_YEAR, 6
    )
    forecasts = [
        row.forecast_revenue
        for row in forecast_df.orderBy("profit_centre", "period").collect()
    ]
    assert forecasts == pytest.approx(
        [0] * 6 + [monthly_sales(month) for month in range(30, 36)], rel=1e-3
    )


def forecast_second_half(spark, amounts_by_month: list[list[float]]) -> list[float]:
    """Forecast one profit centre's revenue for H2 2024 from its monthly posting amounts through June."""
    months = range(2024 * 12 + 6 - len(amounts_by_month), 2024 * 12 + 6)
    postings = [
        {
            "gl_account": "4",
            "profit_centre": "EAST",
            "post_date": date(month // 12, month % 12 + 1, 1),
            "amount_lc": x,
        }
        for month, amounts in zip(months, amounts_by_month, strict=True)
        for x in amounts
    ]
    forecast_df = revenue.revenue_forecast(
        with_reporting_columns(frame(spark, JOURNAL, postings)), MID_YEAR, 6
    )
    return [row.forecast_revenue for row in forecast_df.orderBy("period").collect()]


def test_one_off_spike_has_small_nonzero_effect_on_forecast(spark):
    forecasts = forecast_second_half(
        spark, [[10_000] * (51 if month == 8 else 1) for month in range(30)]
    )
    assert forecasts == pytest.approx([10_000] * 6, rel=1e-3) and forecasts[2] > 10_000


@pytest.mark.parametrize(
    ("more_postings", "larger_postings"), [(6, 1), (20, 1), (1, 6), (1, 20)]
)
def test_seasonal_peak_is_forecast_regardless_of_magnitude(
    spark, more_postings, larger_postings
):
    base_amounts = list(range(50, 151))
    december_amounts = [
        amount * larger_postings for amount in base_amounts
    ] * more_postings
    forecasts = forecast_second_half(
        spark,
        [december_amounts if month % 12 == 11 else base_amounts for month in range(30)],
    )
    assert forecasts == pytest.approx(
        [sum(base_amounts)] * 5 + [sum(december_amounts)], rel=0.01
    )


def test_revenue_forecast_uses_five_years_of_history_and_captures_steep_growth(spark):
    assert forecast_second_half(
        spark, [[200 if month == 5 else 100] for month in range(60)]
    ) == [100] * 5 + [120]
    forecasts = forecast_second_half(
        spark, [[round(1000 * 4 ** (month / 12))] for month in range(30)]
    )
    assert forecasts == pytest.approx(
        [1000 * 4 ** (month / 12) for month in range(30, 36)], rel=0.01
    )


@pytest.mark.parametrize(
    ("job", "option"),
    [
        (predictions.revenue_forecast, "cutoff"),
        (predictions.cash_collection_forecast, "cutoff"),
        (bookkeeping.bad_debt_provision, "as_of"),
        (credit_control.ageing_month_end_history, "as_of"),
        (credit_control.collection_cohorts, "as_of"),
    ],
)
def test_mid_month_date_is_rejected_to_prevent_data_leakage(
    spark, awkward_books, job, option
):
    with pytest.raises(ValueError, match="2024-09-10 is not the last day"):
        job(spark, awkward_books, **{option: date(2024, 9, 10)})


def test_cash_forecast_trains_on_history_of_any_age(spark):
    fields = "invoice_no post_date due_date paid_date"
    history = [(str(i), "2010-09-20", "2010-10-20", "2010-11-05") for i in range(9)]
    invoices_df = frame(
        spark,
        INVOICES,
        make_records(
            fields, *history, ("open", "2024-09-20", "2024-10-20", None), invoice_amt=40
        ),
    )
    forecast_df = payments.cash_collection_forecast(
        invoices_df, THIRD_QUARTER_END, 3
    ).orderBy("period")
    assert [row.forecast_cash for row in forecast_df.collect()] == pytest.approx(
        [1, 37, 1]
    )


def test_late_invoices_score_higher_without_data_leakage(spark, sample_books):
    invoices_df = load(spark, sample_books, INVOICES)
    rows = payments.late_payment_risk(invoices_df, MID_YEAR, CLOSE_DATE, 30).collect()
    late_scores, on_time_scores = (
        [row.late_probability for row in rows if row.is_late is label]
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(late_scores, on_time_scores)).mean() + 1
    ) / 2 >= 0.72
    point_in_time_df = payments.late_payment_risk(
        mask_future_payments(invoices_df, MID_YEAR), MID_YEAR, CLOSE_DATE, 30
    )
    assert_same_rows(
        [row[:2] for row in point_in_time_df.collect()], [row[:2] for row in rows]
    )


def test_new_invoices_have_valid_probability_and_correct_label(spark, books):
    scores_df = predictions.late_payment_risk(spark, books)
    assert all(0 <= row.late_probability <= 1 for row in scores_df.collect())
    expected_sql = """
        SELECT DISTINCT invoice_no, if(due_date <= '2024-12-01', coalesce(paid_date > due_date + 30, true), NULL)
        FROM invoices WHERE post_date > '2024-06-30' AND due_date IS NOT NULL"""
    assert_same_rows(
        collect_tuples(scores_df.drop("late_probability")),
        query_duckdb(books, expected_sql),
    )


def test_cash_forecast_beats_due_date_baseline_without_data_leakage(
    spark, sample_books
):
    invoices_df = load(spark, sample_books, INVOICES)
    rows = payments.cash_collection_forecast(
        invoices_df, THIRD_QUARTER_END, 3
    ).collect()
    assert (
        total_absolute_error(rows, "forecast_cash", "actual_cash")
        < total_absolute_error(rows, "due_cash", "actual_cash") / 2
    )
    point_in_time_df = payments.cash_collection_forecast(
        mask_future_payments(invoices_df, THIRD_QUARTER_END), THIRD_QUARTER_END, 3
    )
    assert_same_rows(
        [row[:5] for row in point_in_time_df.collect()], [row[:5] for row in rows]
    )


def test_cash_forecast_is_bounded_by_open_amount_and_reports_actuals(spark, books):
    forecast_df = predictions.cash_collection_forecast(spark, books)
    centre_stats_df = forecast_df.groupBy("profit_centre", "open_amt").agg(
        F.min("forecast_cash"), F.sum("forecast_cash")
    )
    assert all(
        min_cash >= 0 and total_cash <= open_amt
        for _, open_amt, min_cash, total_cash in centre_stats_df.collect()
    )
    expected_sql = """
        SELECT profit_centre, strftime(month_end, 'P%m/%Y'), sum(invoice_amt),
               coalesce(sum(invoice_amt) FILTER (greatest(last_day(due_date), DATE '2024-10-31') = month_end), 0),
               coalesce(sum(invoice_amt) FILTER (last_day(paid_date) = month_end), 0)
        FROM (SELECT DISTINCT *, unnest(['2024-10-31', '2024-11-30', '2024-12-31'])::DATE AS month_end FROM invoices)
        WHERE invoice_amt > 0 AND due_date IS NOT NULL AND post_date <= '2024-09-30'
          AND coalesce(paid_date > '2024-09-30', true)
        GROUP BY 1, 2"""
    assert_same_rows(
        collect_tuples(forecast_df.drop("forecast_cash")),
        query_duckdb(books, expected_sql),
    )


def test_account_suggestions_meet_holdout_accuracy_threshold(spark, sample_books):
    rows_by_doc = {
        row.doc_no: row
        for row in predictions.account_suggestion(spark, sample_books).collect()
    }
    holdout_sql = """
        SELECT DISTINCT doc_no FROM journal_entries SEMI JOIN gl_accounts USING (gl_account)
        WHERE post_date >= '2024-01-01' AND line_text IS NOT NULL"""
    matches = [
        rows_by_doc[doc].suggested_account == rows_by_doc[doc].gl_account
        for (doc,) in query_duckdb(sample_books, holdout_sql)
    ]
    assert np.mean(matches) >= 0.7


def test_each_non_training_document_gets_one_suggestion_from_training_accounts(
    spark, awkward_books
):
    suggestions_df = predictions.account_suggestion(spark, awkward_books)
    expected_sql = """
        SELECT DISTINCT doc_no, gl_account FROM journal_entries
        WHERE (post_date < '2024-01-01' AND gl_account IN (SELECT gl_account FROM gl_accounts)) IS NOT TRUE"""
    assert_same_rows(
        collect_tuples(suggestions_df.select("doc_no", "gl_account")),
        query_duckdb(awkward_books, expected_sql),
    )
    for row in suggestions_df.collect():
        assert (
            row.suggested_account in {"400000", "410000", "600000", "610000"}
            and 0 <= row.confidence <= 1
        )


def test_suggestions_are_unchanged_when_rules_are_too_large_to_broadcast(
    spark, awkward_books, request
):
    expected = collect_tuples(predictions.account_suggestion(spark, awkward_books))
    request.getfixturevalue("without_broadcasts")
    suggestions_df = predictions.account_suggestion(spark, awkward_books)
    assert_same_rows(collect_tuples(suggestions_df), expected)
    assert "_salt" in get_executed_plan(
        suggestions_df
    ) and "Broadcast" not in get_executed_plan(suggestions_df)


def test_suggestion_uses_full_text_and_ignores_case_and_posted_account(spark):
    fields = ("doc_no", "post_date", "gl_account", "line_text")
    postings = [
        ("1", "2023-05-01", "61", "office rent"),
        ("2", "2023-05-01", "62", "rail fare"),
    ]
    postings += [("3", "2024-05-01", "61", "RAIL Fare"), ("4", None, "62", "rail fare")]
    postings += [("5", "2023-05-01", "unlisted", " " * 9000 + "rail fare")]
    journal_df = frame(
        spark,
        JOURNAL,
        [dict(zip(fields, posting, strict=True)) for posting in postings],
    )

    def get_suggestions(*account_codes: str) -> list[tuple]:
        accounts_df = frame(
            spark, ACCOUNTS, [{"gl_account": account} for account in account_codes]
        )
        suggestions_df = account_coding.account_suggestion(
            journal_df, accounts_df, YEAR_START
        ).where("doc_no >= '3'")
        return collect_tuples(
            suggestions_df.orderBy("doc_no").select("suggested_account", "confidence")
        )

    mixed_case, undated, padded = get_suggestions("61", "62")
    assert mixed_case == undated and mixed_case[0] == padded[0] == "62"
    # Smoothing adds one negative pseudo-count, so a single training example gives a confidence of 0.5.
    assert get_suggestions("61") == [("61", 0.5)] * 3
    assert get_suggestions() == [(None, None)] * 3


def test_each_cost_centre_is_assigned_to_nearest_centroid(spark, books):
    with connect_duckdb(books) as connection:
        expenses_pdf = connection.sql(
            """
            SELECT cost_centre, gl_account[:3] AS account_group, sum(abs(amount_lc))::DOUBLE AS amount
            FROM journal_entries WHERE gl_account NOT LIKE '4%' AND amount_lc != 0 GROUP BY ALL"""
        ).df()
    expenses_pdf = expenses_pdf.pivot_table(
        "amount", "cost_centre", "account_group", fill_value=0
    )
    profiles_pdf = expenses_pdf.div(expenses_pdf.sum(axis=1), axis=0)
    peers_pdf = (
        predictions.cost_centre_peer_groups(spark, books)
        .toPandas()
        .set_index("cost_centre")
        .sort_index()
    )

    assert list(peers_pdf.index) == list(profiles_pdf.index) and set(
        peers_pdf.peer_group
    ) == set(range(1, 9))
    assert peers_pdf.total_expense.astype(float).tolist() == pytest.approx(
        expenses_pdf.sum(axis=1).tolist()
    )
    centroids = profiles_pdf.groupby(peers_pdf.peer_group).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert peers_pdf.distance.tolist() == pytest.approx(
        distances[np.arange(len(peers_pdf)), peers_pdf.peer_group - 1], abs=1e-9
    )
    assert peers_pdf.distance.tolist() == pytest.approx(distances.min(axis=1), abs=1e-9)


@pytest.mark.parametrize(("profiles", "groups"), [(1, 1), (3, 3), (9, 8)])
def test_all_peer_groups_are_populated_when_kmeans_returns_too_few_clusters(
    spark, monkeypatch, profiles, groups
):
    monkeypatch.setattr(peer_groups, "KMeans", lambda **_: KMeans(k=2, maxIter=1))
    second_amounts = [0] * 40 + [10**power for power in range(1, profiles)]
    postings = [
        {"cost_centre": str(centre), "gl_account": account, "amount_lc": amount}
        for centre, second_amount in enumerate(second_amounts)
        for account, amount in {"600": 10**8, "700": second_amount}.items()
    ]
    peers_df = peer_groups.cost_centre_peer_groups(
        with_reporting_columns(frame(spark, JOURNAL, postings)), 8
    )
    assert {row.peer_group for row in peers_df.collect()} == set(range(1, groups + 1))


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    base_posting = {
        "post_date": "2024-03-05",
        "entered_at": "2024-03-05T10:00",
        "doc_type": "KR",
        "amount_lc": -100,
    }
    anomaly_overrides = {
        "amount": {"amount_lc": -90000},
        "cost_centre": {"cost_centre": "C1"},
        "doc_type": {"doc_type": None},
        "entry_time": {"entered_at": "2024-03-05T03:00"},
        "entry_delay": {"post_date": "2023-11-07"},
        "gl_account": {"gl_account": None},
    }
    postings = [
        base_posting
        | {"doc_no": str(i), "gl_account": f"6{i % 2}", "cost_centre": f"C{i % 2}"}
        for i in range(400)
    ]
    postings += [
        postings[0] | {"doc_no": feature} | override
        for feature, override in anomaly_overrides.items()
    ] * 200
    scores_df = anomalies.posting_anomaly_scores(frame(spark, JOURNAL, postings))
    ranked_rows = scores_df.orderBy(F.desc("anomaly_score")).collect()
    assert len(ranked_rows) == 406
    assert all(
        row.main_reason == row.doc_no and row.anomaly_score > 7
        for row in ranked_rows[:6]
    )
    assert all(abs(row.anomaly_score) < 1 for row in ranked_rows[6:])


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, books):
    sizes_sql = """
        SELECT gl_account, list_sort(list(abs(amount_lc)))
        FROM journal_entries WHERE amount_lc IS NOT NULL GROUP BY gl_account"""
    sizes_by_account = dict(query_duckdb(books, sizes_sql))
    rows = auditing.posting_size_quantiles(spark, books).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (account, len(sizes), sizes[-1])
            for account, sizes in sizes_by_account.items()
        ],
    )
    for row in rows:
        sizes = sizes_by_account[row.gl_account]
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = max(
                bisect_left(sizes, estimate) + 1,
                math.floor((quantile - 0.001) * len(sizes)),
            )
            assert min_rank <= min(
                bisect_right(sizes, estimate),
                math.ceil((quantile + 0.001) * len(sizes)),
            )


def test_customer_estimates_are_within_tolerance_at_every_grain(spark, books):
    exact_counts_sql = """
        SELECT profit_centre, ['month', 'year', '', 'all'][grouping(y, m) + 1], y, m, count(*),
               count(DISTINCT customer_id)
        FROM (SELECT *, year(post_date) AS y, month(post_date) AS m FROM invoices)
        WHERE post_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY profit_centre, ROLLUP (y, m)"""
    estimates = {
        row[:5]: row[5]
        for row in credit_control.billed_customer_estimates(spark, books).collect()
    }
    assert estimates == pytest.approx(
        {row[:5]: row[5] for row in query_duckdb(books, exact_counts_sql)}, rel=0.03
    )


def test_sketches_stay_within_error_bounds_on_large_inputs(spark):
    postings_df = spark.range(0, 200_000, 1, 7).selectExpr(
        "'6' AS gl_account", "id * 7919 % 200000 + 1 AS amount_lc"
    )
    row = profiling.posting_size_quantiles(postings_df).first()
    assert [int(row.p50), int(row.p90), int(row.p99)] == pytest.approx(
        [100_000, 180_000, 198_000], abs=20
    )

    invoices_df = spark.range(600_000).selectExpr(
        "'EAST' AS profit_centre",
        "make_date(2024, int(id % 2) + 1, 1) AS post_date",
        "id % 300000 AS customer_id",
    )
    estimates = sorted(
        row.customer_estimate
        for row in profiling.billed_customer_estimates(invoices_df).collect()
    )
    assert estimates == pytest.approx([150_000, 150_000, 300_000, 300_000], rel=0.03)
