"""Audit tests on the journal. All except the cut-off test deduplicate by document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null, first_matching_label
from finclose.functions.money import (
    difference,
    from_cents,
    total_or_zero,
    to_cents,
    total,
)
from finclose.functions.periods import PERIOD_KEYS, period_label
from finclose.operators.joins import skew_aware_join
from finclose.operators.journal import (
    filter_dated_postings,
    deduplicate_postings,
    expense_postings,
    revenue_postings,
    with_account_description,
)
from finclose.operators.medians import lower_medians
from finclose.operators.sliced_window import SLICE, SlicedWindow, previous_row
from finclose.sources.workspace import materialize

_DIGITS = range(1, 10)
_SLICES_PER_POINT = 32


def late_posting_cutoff(gl: DataFrame, closing_day: int) -> DataFrame:
    """Compute the profit at close and the impact of late postings per company and month.

    A month closes at the end of ``closing_day`` of the next month.
    """
    days_late = (
        F.datediff(F.col("entered_at").cast("date"), F.last_day("post_date"))
        - closing_day
    )
    is_late = F.col("days_late") > 0
    return (
        filter_dated_postings(gl)
        .withColumn("days_late", days_late)
        .groupBy("company_code", *PERIOD_KEYS)
        .agg(
            total("amount_lc", where=is_late).alias("late_net"),
            total("amount_lc").alias("final_net"),
            F.count_if(is_late).alias("late_postings"),
            F.max(F.when(is_late, F.col("days_late"))).alias("max_days_late"),
        )
        .select(
            "company_code",
            period_label(),
            difference("final_net", "late_net").alias("net_at_close"),
            "late_net",
            "final_net",
            "late_postings",
            "max_days_late",
        )
    )


def duplicate_postings(gl: DataFrame, within_days: int) -> DataFrame:
    """Find documents with the same account, centres and amount as one posted up to ``within_days`` days earlier.

    Corrections are excluded. Each document is compared only with its immediate predecessor.
    """
    match_keys = ("gl_account", "cost_centre", "profit_centre", "amount_lc")
    candidates = (
        gl.filter(all_not_null("post_date", "gl_account"))
        .filter("amount_lc != 0 AND corrects_doc_no IS NULL")
        .select("doc_no", "post_date", *match_keys)
    )
    date_window = SlicedWindow(candidates, match_keys, ["post_date", "doc_no"])
    with_previous = date_window.apply(earlier=previous_row("doc_no", "post_date"))
    return with_previous.select(
        "doc_no",
        F.col("earlier.doc_no").alias("earlier_doc_no"),
        F.datediff("post_date", "earlier.post_date").alias("days_apart"),
        "gl_account",
        "amount_lc",
    ).filter(F.col("days_apart") <= within_days)


def largest_expense_postings(gl: DataFrame, accounts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` expense documents by absolute amount per cost centre and year."""
    group_keys = ("cost_centre", "fiscal_year")
    detail_columns = ("post_date", "gl_account", "amount_lc", "line_text")
    sort_order = (F.abs("amount_lc").desc(), "doc_no")
    # Take the top k documents per input partition first; duplicate rows share a dense rank.
    # Only these candidates are shuffled and deduplicated, not the full journal with its text columns.
    candidates = (
        filter_dated_postings(expense_postings(gl))
        .filter(all_not_null("amount_lc"))
        .withColumn("split", F.spark_partition_id())
        .withColumn(
            "rank",
            F.dense_rank().over(
                Window.partitionBy(*group_keys, "split").orderBy(*sort_order)
            ),
        )
        .filter(F.col("rank") <= k)
    )
    top_postings = (
        deduplicate_postings(candidates, *group_keys, *detail_columns, keys_from=gl)
        .withColumn(
            "size_rank",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_order)),
        )
        .filter(F.col("size_rank") <= k)
    )
    return with_account_description(top_postings, accounts).select(
        *group_keys,
        "size_rank",
        "doc_no",
        "post_date",
        "gl_account",
        "gl_desc",
        "amount_lc",
        "line_text",
    )


def posting_outliers(gl: DataFrame, mad_threshold: int) -> DataFrame:
    """Find documents whose absolute amount is more than ``mad_threshold`` MADs above their account's median.

    The median and the median absolute deviation (MAD) are exact. Accounts with a MAD of zero are skipped.
    """
    abs_cents = F.abs(to_cents("amount_lc"))
    postings = gl.filter(all_not_null("gl_account", "amount_lc")).withColumn(
        "size", abs_cents
    )
    amounts = materialize(
        deduplicate_postings(postings, "gl_account", "size").drop("doc_no")
    )
    medians = lower_medians(amounts, "gl_account", F.col("size")).withColumnRenamed(
        "median", "typical"
    )
    deviation = F.col("size") - F.col("typical")
    mads = lower_medians(
        skew_aware_join(amounts, medians, "gl_account", "size"),
        "gl_account",
        F.abs(deviation),
    )
    account_stats = materialize(medians.join(mads.filter("median > 0"), "gl_account"))
    outliers = (
        skew_aware_join(postings, account_stats, "gl_account", "doc_no")
        .filter(deviation > F.try_multiply("median", F.lit(mad_threshold)))
        .withColumns(
            {
                "median_size": from_cents("typical"),
                "median_deviation": from_cents("median"),
            }
        )
    )
    return deduplicate_postings(
        outliers,
        "gl_account",
        "amount_lc",
        "median_size",
        "median_deviation",
        keys_from=gl,
    )


def first_digit_test(gl: DataFrame) -> DataFrame:
    """Compare the leading-digit distribution of amounts with Benford's law for each document type."""
    first_digit = F.substring(F.abs(to_cents("amount_lc")).cast("string"), 1, 1).cast(
        "int"
    )
    digits = deduplicate_postings(
        gl.filter("amount_lc != 0").withColumn("digit", first_digit),
        "doc_type",
        "digit",
    )
    digit_counts = [
        F.struct(
            F.lit(digit).alias("digit"),
            F.count_if(F.col("digit") == digit).alias("posting_count"),
        )
        for digit in _DIGITS
    ]
    deviation = F.abs(F.col("observed_share") - F.col("expected_share"))
    return (
        digits.groupBy("doc_type")
        .agg(F.array(*digit_counts).alias("counts"), F.count("*").alias("type_count"))
        .select("doc_type", F.inline("counts"), "type_count")
        .withColumn("observed_share", F.col("posting_count") / F.col("type_count"))
        .withColumn("expected_share", F.log10(1 + 1 / F.col("digit")))
        .withColumn(
            "mean_deviation", F.avg(deviation).over(Window.partitionBy("doc_type"))
        )
        .drop("type_count")
    )


def monetary_unit_sample(gl: DataFrame, num_points: int) -> DataFrame:
    """Draw a deterministic sample of documents with probability proportional to absolute amount.

    Documents are selected at ``num_points`` evenly spaced points on the cumulative amount, ordered by document number.
    Per-slice totals identify the slices that contain a sampling point, and only those slices are sorted.
    """
    postings = gl.filter("amount_lc != 0").select("doc_no", "gl_account", "amount_lc")
    documents = SlicedWindow(
        postings, [], ["doc_no"], slices=num_points * _SLICES_PER_POINT
    ).sliced()
    documents = documents.withColumn("size", F.abs("amount_lc"))
    # Count the sampling points in the interval (ends_at - size, ends_at] using exact decimal arithmetic.
    hits = F.expr(
        f"ends_at * {num_points:d} div length - (ends_at - size) * {num_points:d} div length"
    ).cast("int")
    # There are at most MAX_SLICES slices, which bounds both the unpartitioned window and the broadcast.
    sampled_slices = (
        documents.groupBy(SLICE)
        .agg(total("size").alias("size"))
        .withColumn("ends_at", total_or_zero(F.sum("size").over(Window.orderBy(SLICE))))
        .withColumn("length", F.max("ends_at").over(Window.partitionBy()))
        .filter(hits > 0)
        .select(SLICE, "length", difference("ends_at", "size").alias("slice_start"))
    )
    slice_running_sum = F.sum("size").over(Window.partitionBy(SLICE).orderBy("doc_no"))
    return (
        documents.join(F.broadcast(sampled_slices), SLICE)
        .withColumn("ends_at", total_or_zero(F.col("slice_start") + slice_running_sum))
        .select(
            *postings.columns,
            F.col("ends_at").alias("cumulative_amt"),
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )


def invoice_ledger_reconciliation(gl: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find invoices with missing or mismatched revenue postings, and revenue posted for unknown invoices.

    Uses a union and aggregation instead of a join. This pre-aggregates invoices with many postings before
    the shuffle and deduplicates invoices without a separate pass.
    """
    revenue = deduplicate_postings(
        revenue_postings(gl).filter(all_not_null("invoice_no")),
        "invoice_no",
        "amount_lc",
    )
    combined = revenue.select(
        "invoice_no", "amount_lc", F.lit(True).alias("is_posting")
    ).unionByName(
        invoices.select("invoice_no", "invoice_amt", F.lit(False).alias("is_posting")),
        allowMissingColumns=True,
    )
    invoice_totals = combined.groupBy("invoice_no").agg(
        F.max("invoice_amt").alias("invoice_amt"),
        total("amount_lc").alias("posted_amt"),
        F.count_if("is_posting").alias("posting_count"),
        F.every("is_posting").alias("only_postings"),
    )
    amount_diff = difference("posted_amt", total_or_zero("invoice_amt"))
    finding_conditions = {
        "not_posted": F.col("posting_count") == 0,
        "no_invoice": F.col("only_postings"),
        "amount_differs": amount_diff != 0,
    }
    return invoice_totals.select(
        "invoice_no",
        first_matching_label(finding_conditions).alias("finding"),
        "invoice_amt",
        "posted_amt",
        "posting_count",
        amount_diff.alias("difference"),
    ).filter(all_not_null("finding"))
