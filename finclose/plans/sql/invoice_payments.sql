-- How much of each invoice counts as paid.
SELECT invoice_no, status, invoice_amt, CASE WHEN status = 'PAID' THEN invoice_amt ELSE 0 END AS paid_amt
FROM invoices
