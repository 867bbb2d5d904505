-- The five pairs of account and profit centre that moved each month's profit most.
WITH postings AS (
    SELECT *, dense_rank() OVER (ORDER BY last_day(post_date)) AS step FROM journal_entries WHERE post_date IS NOT NULL
), periods AS (
    SELECT DISTINCT strftime(post_date, 'P%m/%Y') AS period, step, unnest([0, 1]) AS back FROM postings WHERE step > 1
), moves AS (
    SELECT period, gl_account, profit_centre, coalesce(sum(amount_lc) FILTER (back = 0), 0) AS net,
           coalesce(sum(amount_lc) FILTER (back = 1), 0) AS prev_net, net - prev_net AS net_change
    FROM periods
    JOIN postings ON postings.step = periods.step - back
    GROUP BY period, gl_account, profit_centre
)
SELECT period, row_number() OVER by_size::INTEGER AS driver_rank, gl_account, profit_centre, net, prev_net,
       net_change, sum(net_change) OVER (PARTITION BY period) AS month_change
FROM moves
WHERE net_change != 0
WINDOW by_size AS (PARTITION BY period ORDER BY abs(net_change) DESC, gl_account, profit_centre)
QUALIFY driver_rank <= 5
