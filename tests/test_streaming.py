"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import pytest

from finclose.session import get_shuffle_partitions
from finclose.sources.schemas import INVOICES, INVOICE_CHANGES, JOURNAL, PLAN_LINES
from finclose.sources.tables import load
from finclose.streaming import alerts, ledger, receivables
from tests.support import write_input_file, collect_tuples

# Maps each job to its streaming source tables.
STREAMS = {
    ledger.stream_journal_ingest: [JOURNAL],
    ledger.stream_account_balances: [JOURNAL],
    ledger.stream_pnl_by_period: [JOURNAL],
    ledger.stream_posting_activity: [JOURNAL],
    alerts.stream_plan_overrun_alerts: [JOURNAL],
    receivables.stream_receivables_scorecard: [INVOICE_CHANGES],
    receivables.stream_unposted_invoices: [INVOICES, JOURNAL],
}


def test_stream_starts_with_empty_source_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    (input_dir / JOURNAL.file_name).mkdir(parents=True)
    assert ledger.stream_pnl_by_period(session, str(input_dir), out_dir).isEmpty()
    write_input_file(input_dir, JOURNAL, [{"doc_no": "1", "amount_lc": 5}])
    assert (
        ledger.stream_pnl_by_period(session, str(input_dir), out_dir).first().net_profit
        == 5
    )
    assert get_shuffle_partitions(session) == 500


def test_late_arriving_row_moves_alert_to_earlier_posting(spark, tmp_path):
    input_dir = write_input_file(
        tmp_path / "in",
        PLAN_LINES,
        [{"plan_month": "2024-03-15", "cost_centre": "IT", "plan_amt": 100}],
    )

    def append_and_get_alerts(*postings: tuple) -> list[tuple]:
        base_posting = {
            "post_date": "2024-03-01",
            "gl_account": "6",
            "cost_centre": "IT",
        }
        fields = ("doc_no", "entered_at", "amount_lc")
        write_input_file(
            input_dir,
            JOURNAL,
            [
                base_posting | dict(zip(fields, posting, strict=True))
                for posting in postings
            ],
        )
        alerts_df = alerts.stream_plan_overrun_alerts(
            spark, input_dir, str(tmp_path / "out")
        )
        return collect_tuples(alerts_df.select("doc_no", "actual_expense"))

    assert append_and_get_alerts(("b", "2024-03-05", -100)) == []
    assert append_and_get_alerts(("c", "2024-03-09", -1)) == [("c", 101)]
    assert append_and_get_alerts(("a", "2024-03-02", -1), ("c", "2024-03-09", -1)) == [
        ("b", 102)
    ]
