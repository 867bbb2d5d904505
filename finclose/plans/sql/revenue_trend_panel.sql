-- Monthly revenue and its rolling mean in millions.
WITH months AS (
    SELECT year(post_date)::INTEGER AS fiscal_year, strftime(post_date, 'P%m/%Y') AS period,
           month(post_date)::INTEGER AS month_num,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS total_revenue,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS total_expense,
           coalesce(sum(amount_lc), 0) AS net_profit
    FROM journal_entries
    GROUP BY ALL
)
SELECT period, strftime(make_date(fiscal_year, month_num, 1), '%b') AS month_label,
       total_revenue::DOUBLE / 1e6 AS revenue_m,
       round_even((sum(total_revenue) OVER recent)::DOUBLE / count(*) OVER recent, 0) / 1e6 AS rolling_3m_rev_m
FROM months
WHERE period IS NOT NULL
WINDOW recent AS (ORDER BY fiscal_year, month_num ROWS 2 PRECEDING)
ORDER BY fiscal_year, month_num
