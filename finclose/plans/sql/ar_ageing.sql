-- Each profit centre's invoice amounts by ageing bucket.
SELECT profit_centre,
       coalesce(sum(invoice_amt) FILTER (age <= 0), 0) AS "current",
       coalesce(sum(invoice_amt) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(invoice_amt) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(invoice_amt) FILTER (age > 60), 0) AS over_60,
       count(invoice_no) AS invoice_count
FROM (SELECT *, DATE '2024-12-31' - due_date AS age FROM invoices)
GROUP BY profit_centre
ORDER BY profit_centre NULLS LAST
