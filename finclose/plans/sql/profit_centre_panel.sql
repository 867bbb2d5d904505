-- The profit centres' revenue, expense and net result in millions.
SELECT profit_centre,
       coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0)::DOUBLE / 1e6 AS revenue_m,
       coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0)::DOUBLE / 1e6 AS expense_m,
       coalesce(sum(amount_lc), 0)::DOUBLE / 1e6 AS net_m,
       net_m >= 0 AS is_profit
FROM journal_entries
GROUP BY profit_centre
ORDER BY revenue_m DESC, profit_centre NULLS LAST
