-- Monthly revenue, expense and net profit in millions, with the margin.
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
       total_revenue::DOUBLE / 1e6 AS revenue_m, total_expense::DOUBLE / 1e6 AS expense_m,
       net_profit::DOUBLE / 1e6 AS net_profit_m,
       round_even(net_profit::DOUBLE / nullif(total_revenue, 0)::DOUBLE * 100 * 100, 0) / 100 AS margin_pct,
       net_profit >= 0 AS is_profit
FROM months
WHERE period IS NOT NULL
ORDER BY fiscal_year, month_num
