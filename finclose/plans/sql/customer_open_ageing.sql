-- Each customer's unpaid invoices by ageing bucket.
WITH unpaid AS (
    SELECT DISTINCT *,
           CASE WHEN due_date > DATE '2024-12-31' THEN 0 ELSE DATE '2024-12-31' - due_date END::INTEGER AS age
    FROM invoices
    WHERE status IS DISTINCT FROM 'PAID'
)
SELECT customer_id,
       coalesce(sum(invoice_amt) FILTER (age <= 0), 0) AS "current",
       coalesce(sum(invoice_amt) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(invoice_amt) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(invoice_amt) FILTER (age > 60), 0) AS over_60,
       coalesce(sum(invoice_amt), 0) AS open_amt, count(*) AS invoice_count, max(age) AS max_overdue_days
FROM unpaid
GROUP BY customer_id
