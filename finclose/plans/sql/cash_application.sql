-- Where each customer's cumulated payments overlap the cumulated invoices, and what is left of either.
WITH paid AS (
    SELECT *, sum(payment_amt) OVER (PARTITION BY customer_id ORDER BY received_date, payment_id) AS paid_to
    FROM (SELECT DISTINCT * FROM incoming_payments)
    WHERE customer_id IS NOT NULL AND received_date IS NOT NULL AND payment_amt > 0
), billed AS (
    SELECT *, sum(invoice_amt) OVER (PARTITION BY customer_id ORDER BY post_date, invoice_no) AS billed_to
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE customer_id IS NOT NULL AND post_date IS NOT NULL AND invoice_amt > 0
), lines AS (
    SELECT customer_id, payment_id, invoice_no, 'applied' AS line_kind,
           least(paid_to, billed_to) - greatest(paid_to - payment_amt, billed_to - invoice_amt) AS line_amt,
           greatest(received_date, post_date) AS applied_date
    FROM paid JOIN billed USING (customer_id)
    UNION ALL
    SELECT customer_id, payment_id, NULL, 'on_account', least(payment_amt, paid_to - coalesce(owed, 0)), NULL
    FROM paid LEFT JOIN (SELECT customer_id, max(billed_to) AS owed FROM billed GROUP BY 1) USING (customer_id)
    UNION ALL
    SELECT customer_id, NULL, invoice_no, 'open', least(invoice_amt, billed_to - coalesce(received, 0)), NULL
    FROM billed LEFT JOIN (SELECT customer_id, max(paid_to) AS received FROM paid GROUP BY 1) USING (customer_id)
)
SELECT * FROM lines WHERE line_amt > 0
