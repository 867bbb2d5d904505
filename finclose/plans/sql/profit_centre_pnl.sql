-- Each profit centre's revenue, expense and net result.
SELECT profit_centre,
       coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS revenue,
       coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS expense,
       coalesce(sum(amount_lc), 0) AS net
FROM journal_entries
GROUP BY profit_centre
ORDER BY revenue DESC, profit_centre NULLS LAST
