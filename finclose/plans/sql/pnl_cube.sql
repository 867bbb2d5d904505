-- Profit and loss by period, profit centre and cost centre, with all subtotals.
SELECT grouping(period, profit_centre, cost_centre)::INTEGER AS total_level, period, profit_centre, cost_centre,
       coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS revenue,
       coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS expense,
       coalesce(sum(amount_lc), 0) AS net, count(*) AS posting_count
FROM (SELECT *, strftime(post_date, 'P%m/%Y') AS period FROM journal_entries)
GROUP BY CUBE (period, profit_centre, cost_centre)
HAVING count(*) > 0
