-- The headline figures of each fiscal year, from that year's postings and invoices alone.
WITH centres AS (
    SELECT year(post_date) AS fiscal_year, cost_centre, sum(amount_lc) FILTER (gl_account LIKE '4%') AS revenue,
           sum(abs(amount_lc)) FILTER (gl_account NOT LIKE '4%') AS expense, count(*) AS postings
    FROM journal_entries
    GROUP BY ALL
), both_books AS (
    SELECT * FROM centres
    UNION ALL BY NAME
    SELECT year(post_date) AS fiscal_year, invoice_no, invoice_amt, status FROM invoices
)
SELECT fiscal_year, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(expense), 0) AS total_expense,
       total_revenue - total_expense AS net_profit,
       coalesce(sum(invoice_amt) FILTER (status = 'OVERDUE'), 0) AS overdue_ar,
       coalesce(sum(invoice_amt) FILTER (status = 'PAID'), 0)::DOUBLE / nullif(sum(invoice_amt), 0)::DOUBLE * 100
           AS collection_rate,
       first(cost_centre ORDER BY expense DESC, cost_centre NULLS LAST) FILTER (expense IS NOT NULL) AS top_cost_centre,
       coalesce(sum(postings), 0) AS gl_postings, count(invoice_no) AS ar_invoices
FROM both_books
GROUP BY fiscal_year
