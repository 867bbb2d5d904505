"""Consolidate a group's ledgers by eliminating intercompany transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.columns import ascending, first_matching_label
from finclose.functions.money import total_or_zero, total
from finclose.functions.periods import (
    PERIOD_KEYS,
    month_index,
    period_label,
    period_from_date,
)
from finclose.operators.joins import skew_aware_join
from finclose.operators.journal import with_ledger_defaults

_MATCH_KEYS = ("company_a", "company_b", "currency", "trade_id")
_POSTING_COLUMNS = (
    "company_code",
    "partner_company",
    "post_date",
    "gl_account",
    "currency",
)


def intercompany_postings(postings: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Return the deduplicated, non-zero postings between the given companies, with a ``match`` key.

    The key combines the company pair, currency and trade ID. If the trade ID is null, it uses the absolute amount.
    """
    company_columns = ("company_code", "partner_company")
    fallback_key = F.when(F.col("trade_id").isNull(), F.abs("amount_dc")).alias("size")
    return (
        postings.filter(_is_intercompany(companies) & (F.col("amount_dc") != 0))
        .select("posting_id", *_POSTING_COLUMNS, "trade_id", "amount_dc")
        .distinct()
        .withColumns(
            {
                "company_a": F.least(*company_columns),
                "company_b": F.greatest(*company_columns),
            }
        )
        .withColumn("match", F.to_json(F.struct(*_MATCH_KEYS, fallback_key)))
    )


def intercompany_matches(postings: DataFrame) -> DataFrame:
    """Aggregate both companies' postings per match. ``finding`` is null if they net to zero in every month."""
    is_company_a = F.col("company_code") == F.col("company_a")
    monthly_totals = postings.groupBy(
        "match", *_MATCH_KEYS, month_index("post_date")
    ).agg(
        F.min("posting_id").alias("first_posting_id"),
        F.count("*").alias("postings"),
        F.count_if(is_company_a).alias("postings_a"),
        total("amount_dc", where=is_company_a).alias("amount_a"),
        total("amount_dc", where=~is_company_a).alias("amount_b"),
    )
    net = F.col("amount_a") + F.col("amount_b")
    finding_conditions = {
        "one_sided": (total(net) != 0) & F.sum("postings_a").isin(0, F.sum("postings")),
        "amount_differs": total(net) != 0,
        "period_differs": F.some(net != 0),
    }
    return monthly_totals.groupBy("match", *_MATCH_KEYS).agg(
        F.min("first_posting_id").alias("first_posting_id"),
        first_matching_label(finding_conditions).alias("finding"),
        F.sum("postings").alias("posting_count"),
        total("amount_a").alias("amount_a"),
        total("amount_b").alias("amount_b"),
        total(net).alias("difference"),
    )


def intercompany_findings(matches: DataFrame) -> DataFrame:
    """Return the matches that do not reconcile."""
    columns = (
        "first_posting_id",
        *_MATCH_KEYS,
        "finding",
        "posting_count",
        "amount_a",
        "amount_b",
        "difference",
    )
    return matches.filter("finding IS NOT NULL").select(*columns)


def elimination_entries(postings: DataFrame, matches: DataFrame) -> DataFrame:
    """Create a reversing entry for each posting in a reconciled match."""
    reconciled = skew_aware_join(
        postings,
        matches.filter("finding IS NULL").select("match"),
        "match",
        "posting_id",
    )
    return reconciled.select(
        "posting_id",
        *_POSTING_COLUMNS,
        "trade_id",
        (-F.col("amount_dc")).alias("amount_dc")
    )


def union_ledgers(journal: DataFrame, group_postings: DataFrame) -> DataFrame:
    """Union both ledgers under a common schema. ``ledger`` and ``document`` identify each row's source."""
    local_ledger = with_ledger_defaults(journal).withColumn(
        "partner_company", F.lit(None).cast("string")
    )
    group_ledger = with_ledger_defaults(group_postings).selectExpr(
        "'group'", "string(posting_id)", *_POSTING_COLUMNS, "amount_dc"
    )
    columns = (
        "'journal' AS ledger",
        "doc_no AS document",
        *_POSTING_COLUMNS,
        "amount_lc AS amount_dc",
    )
    return local_ledger.selectExpr(*columns).union(group_ledger)


def group_trial_balance(translated: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Compute account balances per period before and after intercompany elimination, ignoring duplicates.

    If the eliminations do not net to zero, a ``difference`` line keeps the period total unchanged.
    """
    elimination_amount = F.when(_is_intercompany(companies), -F.col("group_amt")).alias(
        "eliminated"
    )
    balances = (
        translated.select(
            "ledger",
            "document",
            "post_date",
            "gl_account",
            "rate",
            "group_amt",
            elimination_amount,
        )
        .distinct()
        .withColumns(period_from_date("post_date"))
        .groupBy(*PERIOD_KEYS, "gl_account")
        .agg(
            total("group_amt").alias("combined"),
            total("eliminated").alias("eliminated"),
            F.count_if(F.col("rate").isNull()).alias("untranslated"),
        )
    )
    is_account = F.grouping("gl_account") == 0
    lines = balances.groupingSets(
        [(*PERIOD_KEYS, "gl_account"), PERIOD_KEYS], *PERIOD_KEYS, "gl_account"
    ).agg(
        F.when(is_account, "account").otherwise("difference").alias("line_kind"),
        total_or_zero(F.when(is_account, F.sum("combined"))).alias("combined_amt"),
        total_or_zero(
            F.when(is_account, total("eliminated")).otherwise(-total("eliminated"))
        ).alias("elimination_amt"),
        F.when(is_account, F.sum("untranslated"))
        .otherwise(0)
        .alias("untranslated_count"),
    )
    consolidated = total_or_zero(
        F.col("combined_amt") + F.col("elimination_amt")
    ).alias("consolidated_amt")
    return lines.orderBy(ascending(*PERIOD_KEYS, "line_kind", "gl_account")).select(
        period_label(),
        "line_kind",
        "gl_account",
        "combined_amt",
        "elimination_amt",
        consolidated,
        "untranslated_count",
    )


def _is_intercompany(companies: Sequence[str]) -> Column:
    company = F.col("company_code")
    partner = F.col("partner_company")
    return company.isin(*companies) & partner.isin(*companies) & (company != partner)
