-- The monthly profit and loss with its margin.
WITH months AS (
    SELECT year(post_date)::INTEGER AS fiscal_year, strftime(post_date, 'P%m/%Y') AS period,
           month(post_date)::INTEGER AS month_num,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS total_revenue,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS total_expense,
           coalesce(sum(amount_lc), 0) AS net_profit
    FROM journal_entries
    GROUP BY ALL
)
SELECT *, round_even(net_profit::DOUBLE / nullif(total_revenue, 0)::DOUBLE * 100 * 100, 0) / 100 AS margin_pct
FROM months
