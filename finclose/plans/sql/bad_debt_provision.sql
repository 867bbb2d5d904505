-- The open amounts at the end of 2024, times the share of each bucket that stayed unpaid for a year before.
WITH month_ends AS (
    SELECT last_day(DATE '2022-01-01' + to_months(step::INTEGER)) AS month_end FROM range(36) AS steps (step)
), open_items AS (
    SELECT *, month_end - due_date AS age,
           CASE WHEN age <= 0 THEN 'current' WHEN age <= 30 THEN 'days_1_30'
                WHEN age <= 60 THEN 'days_31_60' ELSE 'over_60' END AS bucket,
           coalesce(paid_date > last_day(month_end + INTERVAL 12 MONTH), true) AS is_lost
    FROM (SELECT DISTINCT * FROM invoices)
    JOIN month_ends ON post_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)
    WHERE due_date IS NOT NULL AND invoice_amt > 0
), rates AS (
    SELECT bucket, coalesce(sum(invoice_amt) FILTER (is_lost), 0)::DOUBLE / sum(invoice_amt)::DOUBLE AS rate
    FROM open_items
    WHERE month_end <= DATE '2023-12-31'
    GROUP BY bucket
)
SELECT profit_centre, bucket, sum(invoice_amt) AS open_amt,
       coalesce(rate, highest_rate) AS loss_rate, open_amt * loss_rate AS provision
FROM (SELECT *, (SELECT max(rate) FROM rates) AS highest_rate FROM open_items)
LEFT JOIN rates USING (bucket)
WHERE month_end = DATE '2024-12-31'
GROUP BY profit_centre, bucket, rate, highest_rate
