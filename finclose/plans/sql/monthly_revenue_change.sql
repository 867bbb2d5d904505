-- The monthly profit and loss with the change in revenue.
WITH months AS (
    SELECT year(post_date)::INTEGER AS fiscal_year, strftime(post_date, 'P%m/%Y') AS period,
           month(post_date)::INTEGER AS month_num,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS total_revenue,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS total_expense,
           coalesce(sum(amount_lc), 0) AS net_profit
    FROM journal_entries
    GROUP BY ALL
)
SELECT *,
       lag(total_revenue) OVER timeline AS prev_revenue,
       total_revenue - prev_revenue AS mom_variance,
       round_even(mom_variance::DOUBLE / nullif(prev_revenue, 0)::DOUBLE * 100 * 100, 0) / 100 AS mom_pct
FROM months
WINDOW timeline AS (PARTITION BY period IS NULL ORDER BY fiscal_year, month_num)
