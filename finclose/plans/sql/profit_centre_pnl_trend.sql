-- Margin, change in revenue and rolling revenue of every profit centre.
WITH months AS (
    SELECT profit_centre, last_day(post_date) AS month_end,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS total_revenue,
           coalesce(sum(amount_lc), 0) AS net_profit
    FROM journal_entries
    WHERE post_date IS NOT NULL
    GROUP BY ALL
)
SELECT profit_centre, strftime(month_end, 'P%m/%Y') AS period, total_revenue, net_profit,
       round_even(net_profit::DOUBLE / nullif(total_revenue, 0)::DOUBLE * 100 * 100, 0) / 100 AS margin_pct,
       lag(total_revenue) OVER timeline AS prev_revenue,
       round_even((total_revenue - prev_revenue)::DOUBLE / nullif(prev_revenue, 0)::DOUBLE * 100 * 100, 0) / 100
           AS mom_pct,
       round_even((sum(total_revenue) OVER recent)::DOUBLE / count(*) OVER recent, 0) AS rolling_3m_rev
FROM months
WINDOW timeline AS (PARTITION BY profit_centre ORDER BY month_end),
       recent AS (PARTITION BY profit_centre ORDER BY month_end ROWS 2 PRECEDING)
