"""Jobs for a group of companies: currency translation, revaluation, intercompany matching and consolidation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE, GROUP_COMPANIES
from finclose.operators import consolidation, currencies
from finclose.operators.journal import with_ledger_defaults
from finclose.sources.csv_products import read_product, write_product
from finclose.sources.schemas import EXCHANGE_RATES, GROUP_POSTINGS, JOURNAL
from finclose.sources.tables import load
from finclose.sources.workspace import (
    materialize,
    resolve_output_dir,
    save_table,
    scratch_tables,
)


def currency_translation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated group postings with exchange rates and group-currency amounts to ``translated_postings``."""
    columns = (
        "posting_id",
        "company_code",
        "post_date",
        "gl_account",
        "currency",
        "amount_dc",
    )
    postings = _load_postings(spark, input_dir).select(*columns)
    translated = currencies.with_group_amount(
        postings, load(spark, input_dir, EXCHANGE_RATES)
    ).distinct()
    return save_table(
        translated, resolve_output_dir(spark, output_dir), "translated_postings"
    )


def foreign_currency_revaluation(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each company's unrealised exchange gains and losses on uncleared foreign-currency items."""
    rates = load(spark, input_dir, EXCHANGE_RATES)
    return currencies.foreign_currency_revaluation(
        _load_postings(spark, input_dir), rates, as_of
    )


def intercompany_elimination(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    companies: Sequence[str] = GROUP_COMPANIES
) -> DataFrame:
    """Write ``elimination_entries`` for offsetting intercompany postings, and return the matches that do not offset."""
    with scratch_tables(spark) as stage:
        postings = stage(
            consolidation.intercompany_postings(
                _load_postings(spark, input_dir), companies
            )
        )
        matches = materialize(consolidation.intercompany_matches(postings))
        entries = consolidation.elimination_entries(postings, matches)
        save_table(
            entries, resolve_output_dir(spark, output_dir), "elimination_entries"
        )
    return consolidation.intercompany_findings(matches)


def group_consolidation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    companies: Sequence[str] = GROUP_COMPANIES
) -> DataFrame:
    """Publish the monthly ``group_trial_balance`` across all ledgers, and quarantine the ``untranslated_postings``."""
    ledger = consolidation.union_ledgers(
        load(spark, input_dir, JOURNAL), load(spark, input_dir, GROUP_POSTINGS)
    )
    translated = currencies.with_group_amount(
        ledger, load(spark, input_dir, EXCHANGE_RATES)
    )
    out_dir = resolve_output_dir(spark, output_dir)
    save_table(
        translated.filter("rate IS NULL").select(*ledger.columns).distinct(),
        out_dir,
        "untranslated_postings",
    )
    balance = consolidation.group_trial_balance(translated, companies)
    return read_product(
        spark,
        write_product(balance, out_dir, "group_trial_balance"),
        balance.schema,
        in_order=True,
    )


def _load_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_ledger_defaults(load(spark, input_dir, GROUP_POSTINGS))
