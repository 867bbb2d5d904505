-- The headline figures of receivables.
SELECT coalesce(sum(invoice_amt) FILTER (status = 'OVERDUE'), 0) AS overdue_ar,
       coalesce(sum(invoice_amt) FILTER (status = 'PAID'), 0)::DOUBLE
           / nullif(sum(invoice_amt), 0)::DOUBLE * 100 AS collection_rate,
       count(*) AS ar_invoices
FROM invoices
