-- The ageing bucket of each invoice.
SELECT invoice_no, due_date,
       CASE WHEN due_date > DATE '2024-12-31' THEN 0 ELSE DATE '2024-12-31' - due_date END::INTEGER AS overdue_days,
       CASE WHEN overdue_days <= 0 THEN 'current' WHEN overdue_days <= 30 THEN 'days_1_30'
            WHEN overdue_days <= 60 THEN 'days_31_60' WHEN overdue_days > 60 THEN 'over_60' END AS bucket
FROM invoices
