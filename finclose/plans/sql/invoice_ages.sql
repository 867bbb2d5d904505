-- How many days each invoice is past its due date.
SELECT invoice_no, due_date,
       CASE WHEN due_date > DATE '2024-12-31' THEN 0 ELSE DATE '2024-12-31' - due_date END::INTEGER AS overdue_days
FROM invoices
