-- Every invoice marked overdue, ranked by amount within its profit centre.
SELECT invoice_no, profit_centre, customer_id, due_date, invoice_amt,
       CASE WHEN due_date > DATE '2024-12-31' THEN 0 ELSE DATE '2024-12-31' - due_date END::INTEGER AS overdue_days,
       CASE WHEN overdue_days <= 0 THEN 'current' WHEN overdue_days <= 30 THEN 'days_1_30'
            WHEN overdue_days <= 60 THEN 'days_31_60' WHEN overdue_days > 60 THEN 'over_60' END AS bucket,
       row_number() OVER (PARTITION BY profit_centre ORDER BY invoice_amt DESC NULLS LAST, invoice_no) AS work_rank
FROM (SELECT DISTINCT * FROM invoices)
WHERE status = 'OVERDUE'
