-- Every invoice with its paid amount and days overdue.
SELECT invoice_no, post_date, due_date, profit_centre, invoice_amt,
       CASE WHEN status = 'PAID' THEN invoice_amt ELSE 0 END AS paid_amt, status,
       CASE WHEN due_date > DATE '2024-12-31' THEN 0 ELSE DATE '2024-12-31' - due_date END::INTEGER AS overdue_days
FROM invoices
