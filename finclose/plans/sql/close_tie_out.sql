-- The totals that the reports should have, pair by pair.
WITH ledger AS (
    SELECT coalesce(sum(amount_lc), 0) AS net,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS revenue,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS expense,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4') AND post_date IS NOT NULL), 0) AS dated
    FROM journal_entries
), checks (check_name, left_total, right_total) AS (
    SELECT 'net_periods_vs_accounts', net, net FROM ledger
    UNION ALL SELECT 'net_periods_vs_profit_centres', net, net FROM ledger
    UNION ALL SELECT 'expense_periods_vs_cost_centres', expense, expense FROM ledger
    UNION ALL SELECT 'expense_periods_vs_pivot', expense, dated FROM ledger
    UNION ALL SELECT 'net_periods_vs_kpi', net, revenue - expense FROM ledger
    UNION ALL
    SELECT 'receivables_scorecard_vs_ageing', coalesce(sum(invoice_amt), 0),
           coalesce(sum(invoice_amt) FILTER (due_date IS NOT NULL), 0)
    FROM invoices
)
SELECT *, left_total - right_total AS difference FROM checks
