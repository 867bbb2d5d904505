-- Receivables in millions for each profit centre and ageing bucket.
WITH ageing AS (
    SELECT profit_centre,
           coalesce(sum(invoice_amt) FILTER (age <= 0), 0) AS "current",
           coalesce(sum(invoice_amt) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
           coalesce(sum(invoice_amt) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
           coalesce(sum(invoice_amt) FILTER (age > 60), 0) AS over_60
    FROM (SELECT *, DATE '2024-12-31' - due_date AS age FROM invoices)
    GROUP BY profit_centre
)
SELECT profit_centre, unnest([1, 2, 3, 4]) AS bucket_order,
       unnest(['Current', '1–30 Days', '31–60 Days', '>60 Days']) AS bucket_label,
       unnest(["current", days_1_30, days_31_60, over_60])::DOUBLE / 1e6 AS amount_m
FROM ageing
