-- How much of each month's billing was collected by each later month end.
WITH followed AS (
    SELECT date_trunc('month', post_date)::DATE AS cohort_month, invoice_amt, paid_date,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-12-01')))::INTEGER AS months_after
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE post_date <= DATE '2024-12-31' AND invoice_amt > 0
)
SELECT cohort_month, months_after, sum(invoice_amt) AS billed_amt,
       coalesce(sum(invoice_amt) FILTER (paid_date <= last_day(cohort_month + to_months(months_after))), 0)
           AS collected_amt,
       collected_amt::DOUBLE / billed_amt::DOUBLE * 100 AS collection_rate
FROM followed
GROUP BY cohort_month, months_after
