-- The eight headline figures of the close.
WITH receivables AS (
    SELECT coalesce(sum(invoice_amt) FILTER (status = 'OVERDUE'), 0) AS overdue_ar,
           coalesce(sum(invoice_amt) FILTER (status = 'PAID'), 0)::DOUBLE
               / nullif(sum(invoice_amt), 0)::DOUBLE * 100 AS collection_rate,
           count(*) AS ar_invoices
    FROM invoices
), top_centre AS (
    SELECT cost_centre FROM journal_entries
    GROUP BY cost_centre
    ORDER BY sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')) DESC NULLS LAST, cost_centre NULLS LAST
    LIMIT 1
)
SELECT coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS total_revenue,
       coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS total_expense,
       total_revenue - total_expense AS net_profit,
       (SELECT overdue_ar FROM receivables) AS overdue_ar,
       (SELECT collection_rate FROM receivables) AS collection_rate,
       (SELECT cost_centre FROM top_centre) AS top_cost_centre,
       count(*) AS gl_postings,
       (SELECT ar_invoices FROM receivables) AS ar_invoices
FROM journal_entries
