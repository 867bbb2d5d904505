-- The number of rows and the control total of each data product. Lists let null count as a value.
SELECT 'DP_GL_Journal_Entries' AS product, count(*) AS row_count, coalesce(sum(amount_lc), 0) AS amount_total
FROM journal_entries
UNION ALL
SELECT 'DP_PnL_By_Period', count(DISTINCT [last_day(post_date)]), coalesce(sum(amount_lc), 0) FROM journal_entries
UNION ALL
SELECT 'DP_Trial_Balance', count(DISTINCT [gl_account]), coalesce(sum(amount_lc), 0) FROM journal_entries
UNION ALL
SELECT 'DP_ProfitCentre_PnL', count(DISTINCT [profit_centre]), coalesce(sum(amount_lc), 0) FROM journal_entries
UNION ALL
SELECT 'DP_CostCentre_Expenses', count(DISTINCT [cost_centre]),
       coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0)
FROM journal_entries
UNION ALL
SELECT 'DP_DSO_Scorecard', count(DISTINCT [profit_centre]), coalesce(sum(invoice_amt), 0) FROM invoices
UNION ALL
SELECT 'DP_AR_Ageing', count(*), coalesce(sum(invoice_amt), 0) FROM invoices
