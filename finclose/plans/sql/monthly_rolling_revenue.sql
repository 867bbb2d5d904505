-- The monthly profit and loss with the mean revenue of three months.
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
       round_even((sum(total_revenue) OVER recent)::DOUBLE / nullif(count(period) OVER recent, 0), 0) AS rolling_3m_rev
FROM months
WINDOW recent AS (PARTITION BY period IS NULL ORDER BY fiscal_year, month_num ROWS 2 PRECEDING)
