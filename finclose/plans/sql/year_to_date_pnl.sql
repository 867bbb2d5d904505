-- Each company's year to date against the same months of the year before.
WITH months AS (
    SELECT coalesce(company_code, '1000') AS company_code, last_day(post_date) AS month_end,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS revenue,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS expense,
           coalesce(sum(amount_lc), 0) AS net
    FROM journal_entries
    GROUP BY 1, 2
), compared AS (
    SELECT other.* REPLACE (own.month_end AS month_end), year(own.month_end) - year(other.month_end) AS years_ago
    FROM months AS own
    JOIN months AS other ON own.company_code = other.company_code AND month(other.month_end) <= month(own.month_end)
)
SELECT company_code, strftime(month_end, 'P%m/%Y') AS period,
       sum(revenue) FILTER (years_ago = 0) AS ytd_revenue,
       sum(expense) FILTER (years_ago = 0) AS ytd_expense,
       sum(net) FILTER (years_ago = 0) AS ytd_net,
       coalesce(sum(revenue) FILTER (years_ago = 1), 0) AS prior_ytd_revenue,
       coalesce(sum(net) FILTER (years_ago = 1), 0) AS prior_ytd_net,
       (ytd_revenue - prior_ytd_revenue)::DOUBLE / nullif(prior_ytd_revenue, 0)::DOUBLE * 100 AS revenue_growth_pct
FROM compared
GROUP BY company_code, month_end
