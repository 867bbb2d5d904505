-- Invoices and booked revenue that do not agree.
WITH booked AS (
    SELECT invoice_no, sum(amount_lc) AS amount, count(*) AS postings
    FROM (SELECT DISTINCT * FROM journal_entries)
    WHERE invoice_no IS NOT NULL AND starts_with(gl_account, '4')
    GROUP BY invoice_no
), billed AS (
    SELECT DISTINCT invoice_no, invoice_amt, true AS is_billed FROM invoices
)
SELECT invoice_no,
       CASE WHEN postings IS NULL THEN 'not_posted' WHEN is_billed THEN 'amount_differs' ELSE 'no_invoice' END
           AS finding,
       invoice_amt, coalesce(amount, 0) AS posted_amt, coalesce(postings, 0) AS posting_count,
       posted_amt - coalesce(invoice_amt, 0) AS difference
FROM billed
FULL JOIN booked USING (invoice_no)
WHERE finding != 'amount_differs' OR difference != 0
