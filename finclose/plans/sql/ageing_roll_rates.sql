-- How open amounts moved between ageing buckets from one month end to the next.
WITH month_ends AS (
    SELECT last_day(DATE '2022-01-01' + to_months(step::INTEGER)) AS month_end FROM range(35) AS steps (step)
), open_items AS (
    SELECT *, last_day(month_end + 1) AS next_end, month_end - due_date AS age, next_end - due_date AS next_age
    FROM (SELECT DISTINCT * FROM invoices)
    JOIN month_ends ON post_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)
    WHERE due_date IS NOT NULL AND invoice_amt > 0
), moves AS (
    SELECT month_end,
           CASE WHEN age <= 0 THEN 'current' WHEN age <= 30 THEN 'days_1_30'
                WHEN age <= 60 THEN 'days_31_60' WHEN age > 60 THEN 'over_60' END AS from_bucket,
           CASE WHEN paid_date <= next_end THEN 'paid'
                WHEN next_age <= 0 THEN 'current' WHEN next_age <= 30 THEN 'days_1_30'
                WHEN next_age <= 60 THEN 'days_31_60' WHEN next_age > 60 THEN 'over_60' END AS to_bucket,
           count(*) AS invoice_count, sum(invoice_amt) AS rolled_amt
    FROM open_items
    GROUP BY ALL
)
SELECT *, rolled_amt::DOUBLE / (sum(rolled_amt) OVER (PARTITION BY month_end, from_bucket))::DOUBLE AS roll_rate
FROM moves
