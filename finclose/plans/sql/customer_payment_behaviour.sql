-- How fast and how punctually each customer pays.
SELECT customer_id, count(*) AS paid_invoices, sum(invoice_amt) AS paid_total,
       sum(invoice_amt::DECIMAL(28, 2) * (paid_date - post_date)::INTEGER)::DOUBLE / paid_total::DOUBLE
           AS weighted_days_to_pay,
       median(paid_date - due_date)::DOUBLE AS median_delay,
       count(*) FILTER (paid_date > due_date) / count(*) * 100 AS late_pct
FROM (SELECT DISTINCT * FROM invoices)
WHERE customer_id IS NOT NULL AND post_date IS NOT NULL AND due_date IS NOT NULL AND paid_date IS NOT NULL
  AND invoice_amt > 0
GROUP BY customer_id
