-- The invoices as they are read.
SELECT invoice_no, post_date, due_date, profit_centre, invoice_amt, status, customer_id, paid_date
FROM invoices
