-- The ageing of each profit centre's open invoices at 36 month ends.
WITH month_ends AS (
    SELECT last_day(DATE '2022-01-01' + to_months(step::INTEGER)) AS month_end FROM range(36) AS steps (step)
)
SELECT month_end, profit_centre,
       coalesce(sum(invoice_amt) FILTER (month_end - due_date <= 0), 0) AS "current",
       coalesce(sum(invoice_amt) FILTER (month_end - due_date BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(invoice_amt) FILTER (month_end - due_date BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(invoice_amt) FILTER (month_end - due_date > 60), 0) AS over_60,
       count(*) AS invoice_count
FROM (SELECT DISTINCT * FROM invoices)
JOIN month_ends ON post_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)
GROUP BY month_end, profit_centre
