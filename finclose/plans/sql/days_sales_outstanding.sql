-- Each profit centre's open amount at 36 month ends, in days of recent billing.
WITH month_ends AS (
    SELECT last_day(DATE '2022-01-01' + to_months(step::INTEGER)) AS month_end FROM range(36) AS steps (step)
), quarters AS (
    SELECT month_end, (date_trunc('month', month_end) - INTERVAL 2 MONTH)::DATE AS first_day FROM month_ends
)
SELECT profit_centre, month_end,
       coalesce(sum(invoice_amt) FILTER (post_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)), 0)
           AS open_amt,
       coalesce(sum(invoice_amt) FILTER (post_date BETWEEN first_day AND month_end), 0) AS billed_3m,
       CASE WHEN billed_3m > 0 THEN open_amt::DOUBLE / billed_3m::DOUBLE * (month_end - first_day + 1) END AS dso_days
FROM (SELECT DISTINCT * FROM invoices)
JOIN quarters ON post_date IS NOT NULL
GROUP BY profit_centre, month_end, first_day
