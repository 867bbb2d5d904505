-- The ledger's headline figures.
SELECT coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS total_revenue,
       coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS total_expense,
       total_revenue - total_expense AS net_profit,
       count(*) AS gl_postings
FROM journal_entries
