"""Output column names and types that downstream systems depend on. Any change here is a breaking change."""

PUBLISHED_COLUMNS = {
    "account_balance_panel": """gl_account string, gl_desc string, balance_m double, is_non_negative boolean,
        balance_label string""",
    "account_period_balances": """company_code string, gl_account string, period string, opening_balance decimal(28,2),
        credit_total decimal(28,2), debit_total decimal(28,2), closing_balance decimal(28,2), posting_count bigint""",
    "account_running_balance": """doc_no string, gl_account string, post_date date, amount_lc decimal(18,2),
        line_no bigint, running_balance decimal(28,2)""",
    "account_suggestion": "doc_no string, gl_account string, suggested_account string, confidence double",
    "ageing_month_end_history": """month_end date, profit_centre string, current decimal(28,2), days_1_30 decimal(28,2),
        days_31_60 decimal(28,2), over_60 decimal(28,2), invoice_count bigint""",
    "ageing_panel": "profit_centre string, bucket_order int, bucket_label string, amount_m double",
    "ageing_roll_rates": """month_end date, from_bucket string, to_bucket string, invoice_count bigint,
        rolled_amt decimal(28,2), roll_rate double""",
    "apply_sign_convention": """delivery_id bigint, doc_no string, post_date date, gl_account string,
        cost_centre string, profit_centre string, amount_lc decimal(18,2), doc_type string, cleared string""",
    "ar_ageing": """profit_centre string, current decimal(28,2), days_1_30 decimal(28,2), days_31_60 decimal(28,2),
        over_60 decimal(28,2), invoice_count bigint""",
    "bank_reconciliation": """payment_id bigint, invoice_no string, customer_id bigint, finding string,
        received_date date, payment_amt decimal(18,2), paid_date date, invoice_amt decimal(18,2)""",
    "billed_customer_estimates": """profit_centre string, grain string, fiscal_year int, month_num int,
        invoice_count bigint, customer_estimate bigint""",
    "cash_application": """customer_id bigint, payment_id bigint, invoice_no string, line_kind string,
        line_amt decimal(18,2), applied_date date""",
    "cash_collection_forecast": """profit_centre string, period string, open_amt decimal(28,2), due_cash decimal(28,2),
        forecast_cash double, actual_cash decimal(28,2)""",
    "close_tie_out": "check_name string, left_total decimal(28,2), right_total decimal(28,2), difference decimal(28,2)",
    "collection_cohorts": """cohort_month date, months_after int, billed_amt decimal(28,2), collected_amt decimal(28,2),
        collection_rate double""",
    "collection_target_panel": """profit_centre string, collection_rate double, rate_label string, target_pct double,
        meets_target boolean""",
    "correction_chains": "doc_no string, root_doc_no string, depth int, chain_postings bigint, chain_net decimal(28,2)",
    "cost_centre_expenses": "cost_centre string, total_expense decimal(28,2), posting_count bigint, avg_expense double",
    "cost_centre_hierarchy_rollup": """cost_centre string, depth int, centre_count bigint, own_expense decimal(28,2),
        group_expense decimal(28,2), group_postings bigint""",
    "cost_centre_month_pivot": """cost_centre string, Jan decimal(28,2), Feb decimal(28,2), Mar decimal(28,2),
        Apr decimal(28,2), May decimal(28,2), Jun decimal(28,2), Jul decimal(28,2), Aug decimal(28,2),
        Sep decimal(28,2), Oct decimal(28,2), Nov decimal(28,2), Dec decimal(28,2)""",
    "cost_centre_peer_groups": "cost_centre string, total_expense decimal(28,2), peer_group int, distance double",
    "cost_centre_plan_variance": """cost_centre string, period string, actual_expense decimal(28,2),
        planned_expense decimal(28,2), variance decimal(28,2), variance_pct double, ytd_variance decimal(28,2)""",
    "currency_translation": """posting_id bigint, company_code string, post_date date, gl_account string,
        currency string, amount_dc decimal(18,2), rate_date date, rate decimal(12,6), group_amt decimal(28,2)""",
    "customer_concentration": """customer_id bigint, open_amt decimal(28,2), exposure_rank bigint, share_pct double,
        cumulative_pct double""",
    "customer_open_ageing": """customer_id bigint, current decimal(28,2), days_1_30 decimal(28,2),
        days_31_60 decimal(28,2), over_60 decimal(28,2), open_amt decimal(28,2), invoice_count bigint,
        max_overdue_days int""",
    "customer_payment_behaviour": """customer_id bigint, paid_invoices bigint, paid_total decimal(28,2),
        weighted_days_to_pay double, median_delay double, late_pct double""",
    "days_sales_outstanding": """profit_centre string, month_end date, open_amt decimal(28,2), billed_3m decimal(28,2),
        dso_days double""",
    "doc_type_distribution": "doc_type string, doc_desc string, count bigint, total_amount decimal(28,2)",
    "doc_type_share_panel": "doc_type string, doc_desc string, count bigint, share_pct double",
    "document_number_gaps": "gap_start bigint, gap_end bigint, missing_count bigint",
    "dso_scorecard": """profit_centre string, total_ar decimal(28,2), total_overdue decimal(28,2),
        avg_overdue_days double, collection_rate double""",
    "duplicate_postings": """doc_no string, earlier_doc_no string, days_apart int, gl_account string,
        amount_lc decimal(18,2)""",
    "executive_kpis": """total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2),
        overdue_ar decimal(28,2), collection_rate double, top_cost_centre string, gl_postings bigint,
        ar_invoices bigint""",
    "expense_heatmap_panel": """cost_centre string, Jan double, Feb double, Mar double, Apr double, May double,
        Jun double, Jul double, Aug double, Sep double, Oct double, Nov double, Dec double""",
    "feeder_journal_merge": """doc_no string, post_date date, gl_account string, cost_centre string,
        profit_centre string, amount_lc decimal(18,2), doc_type string, cleared string, merge_action string""",
    "first_digit_test": """doc_type string, digit int, posting_count bigint, observed_share double,
        expected_share double, mean_deviation double""",
    "fiscal_year_close": """fiscal_year int, total_revenue decimal(28,2), total_expense decimal(28,2),
        net_profit decimal(28,2), overdue_ar decimal(28,2), collection_rate double, top_cost_centre string,
        gl_postings bigint, ar_invoices bigint""",
    "foreign_currency_revaluation": """company_code string, currency string, gl_account string, item_count bigint,
        unrated_count bigint, open_amt decimal(28,2), booked_value decimal(28,2), closing_value decimal(28,2),
        unrealised_gain decimal(28,2)""",
    "frequent_account_assignments": """gl_account string, cost_centre string, profit_centre string,
        posting_estimate bigint, total_postings bigint""",
    "group_consolidation": """period string, line_kind string, gl_account string, combined_amt decimal(28,2),
        elimination_amt decimal(28,2), consolidated_amt decimal(28,2), untranslated_count bigint""",
    "incremental_period_close": """batch_start date, period string, batch_postings bigint, total_revenue decimal(28,2),
        total_expense decimal(28,2), net_profit decimal(28,2)""",
    "intercompany_elimination": """first_posting_id bigint, company_a string, company_b string, currency string,
        trade_id bigint, finding string, posting_count bigint, amount_a decimal(28,2), amount_b decimal(28,2),
        difference decimal(28,2)""",
    "invoice_change_merge": """invoice_no string, post_date date, due_date date, profit_centre string,
        invoice_amt decimal(18,2), status string, customer_id bigint, paid_date date, paid_amt decimal(18,2),
        overdue_days int""",
    "invoice_csv_load": """line_id bigint, invoice_no string, post_date date, due_date date, profit_centre string,
        invoice_amt decimal(18,2), status string, reject_reason string""",
    "invoice_fact": """invoice_no string, post_date date, due_date date, profit_centre string,
        invoice_amt decimal(18,2), paid_amt decimal(18,2), status string, overdue_days int""",
    "invoice_ledger_reconciliation": """invoice_no string, finding string, invoice_amt decimal(18,2),
        posted_amt decimal(28,2), posting_count bigint, difference decimal(28,2)""",
    "invoice_status_history": """invoice_no string, version_no int, status string, valid_from timestamp_ntz,
        valid_to timestamp_ntz, is_current boolean""",
    "invoice_validation": "invoice_no string, rule string, profit_centre string, invoice_amt decimal(18,2)",
    "journal_csv_load": """line_id bigint, doc_no string, post_date date, gl_account string, cost_centre string,
        profit_centre string, amount_lc decimal(18,2), doc_type string, cleared string, reject_reason string""",
    "journal_fact": """doc_no string, post_date date, period string, fiscal_year int, company_code string,
        gl_account string, gl_desc string, cost_centre string, profit_centre string, amount_lc decimal(18,2),
        currency string, doc_type string, cleared string, month string, month_num int, is_revenue int,
        is_expense int""",
    "journal_period_reload": """period string, posting_count bigint, net_amount decimal(28,2),
        last_entered_at timestamp_ntz""",
    "journal_validation": "doc_no string, rule string, copies bigint, amount_lc decimal(18,2)",
    "largest_expense_postings": """cost_centre string, fiscal_year int, size_rank int, doc_no string, post_date date,
        gl_account string, gl_desc string, amount_lc decimal(18,2), line_text string""",
    "late_payment_risk": "invoice_no string, late_probability double, is_late boolean",
    "late_posting_cutoff": """company_code string, period string, net_at_close decimal(28,2), late_net decimal(28,2),
        final_net decimal(28,2), late_postings bigint, max_days_late int""",
    "monetary_unit_sample": """doc_no string, gl_account string, amount_lc decimal(18,2), cumulative_amt decimal(28,2),
        hits int""",
    "monthly_pnl_panel": """period string, month_label string, revenue_m double, expense_m double, net_profit_m double,
        margin_pct double, is_profit boolean""",
    "offsetting_item_clearing": """credit_doc_no string, debit_doc_no string, company_code string, gl_account string,
        cleared_amt decimal(18,2)""",
    "overdue_invoice_worklist": """invoice_no string, profit_centre string, customer_id bigint, due_date date,
        invoice_amt decimal(18,2), overdue_days int, bucket string, work_rank bigint""",
    "period_close": "product string, row_count bigint, amount_total decimal(28,2)",
    "pnl_cube": """total_level int, period string, profit_centre string, cost_centre string, revenue decimal(28,2),
        expense decimal(28,2), net decimal(28,2), posting_count bigint""",
    "pnl_trend": """fiscal_year int, period string, month_num int, total_revenue decimal(28,2),
        total_expense decimal(28,2), net_profit decimal(28,2), margin_pct double, prev_revenue decimal(28,2),
        mom_variance decimal(28,2), mom_pct double, rolling_3m_rev double""",
    "posting_outliers": """doc_no string, gl_account string, amount_lc decimal(18,2), median_size decimal(18,2),
        median_deviation decimal(18,2)""",
    "posting_size_quantiles": """gl_account string, amount_count bigint, max_size decimal(18,2), p50 decimal(18,2),
        p90 decimal(18,2), p99 decimal(18,2)""",
    "profit_centre_panel": "profit_centre string, revenue_m double, expense_m double, net_m double, is_profit boolean",
    "profit_centre_pnl": "profit_centre string, revenue decimal(28,2), expense decimal(28,2), net decimal(28,2)",
    "profit_centre_pnl_trend": """profit_centre string, period string, total_revenue decimal(28,2),
        net_profit decimal(28,2), margin_pct double, prev_revenue decimal(28,2), mom_pct double,
        rolling_3m_rev double""",
    "profit_variance_drivers": """period string, driver_rank int, gl_account string, profit_centre string,
        net decimal(28,2), prev_net decimal(28,2), net_change decimal(28,2), month_change decimal(28,2)""",
    "revenue_forecast": """profit_centre string, period string, forecast_revenue double, baseline_revenue double,
        actual_revenue decimal(28,2)""",
    "revenue_postings": """doc_no string, post_date date, period string, gl_account string, gl_desc string,
        profit_centre string, amount_lc decimal(18,2), doc_type string""",
    "revenue_trend_panel": "period string, month_label string, revenue_m double, rolling_3m_rev_m double",
    "service_cost_allocation": "period string, cost_centre string, direct_expense decimal(28,2), final_expense double",
    "sql_fact_views": """profit_centre string, revenue decimal(28,2), invoiced decimal(28,2), paid decimal(28,2),
        past_due decimal(28,2)""",
    "stream_account_balances": """company_code string, gl_account string, gl_desc string, balance decimal(28,2),
        uncleared_balance decimal(28,2), posting_count bigint, last_entered_at timestamp_ntz""",
    "stream_journal_ingest": """doc_no string, post_date date, period string, fiscal_year int, company_code string,
        gl_account string, gl_desc string, cost_centre string, profit_centre string, amount_lc decimal(18,2),
        currency string, doc_type string, cleared string, month string, month_num int, is_revenue int,
        is_expense int""",
    "stream_plan_overrun_alerts": """cost_centre string, period string, planned_expense decimal(28,2),
        actual_expense decimal(28,2), doc_no string, crossed_at timestamp_ntz""",
    "stream_pnl_by_period": """fiscal_year int, period string, month_num int, total_revenue decimal(28,2),
        total_expense decimal(28,2), net_profit decimal(28,2), margin_pct double""",
    "stream_posting_activity": """window_start timestamp_ntz, doc_type string, posting_count bigint,
        total_amount decimal(28,2), backdated_count bigint""",
    "stream_receivables_scorecard": """profit_centre string, invoice_count bigint, total_ar decimal(28,2),
        total_overdue decimal(28,2), collection_rate double""",
    "stream_unposted_invoices": "invoice_no string, post_date date, profit_centre string, invoice_amt decimal(18,2)",
    "top_cost_centres_by_period": """period string, expense_rank int, cost_centre string, total_expense decimal(28,2),
        share_pct double""",
    "trial_balance": """gl_account string, gl_desc string, balance decimal(28,2), posting_count bigint,
        avg_posting_amt double""",
    "uncleared_item_ageing": """gl_account string, gl_desc string, current decimal(28,2), days_1_30 decimal(28,2),
        days_31_60 decimal(28,2), over_60 decimal(28,2), item_count bigint, oldest_date date""",
    "year_end_closing_entries": """company_code string, fiscal_year int, entry_kind string, gl_account string,
        entry_date date, entry_amt decimal(28,2)""",
    "year_to_date_pnl": """company_code string, period string, ytd_revenue decimal(28,2), ytd_expense decimal(28,2),
        ytd_net decimal(28,2), prior_ytd_revenue decimal(28,2), prior_ytd_net decimal(28,2),
        revenue_growth_pct double""",
}
