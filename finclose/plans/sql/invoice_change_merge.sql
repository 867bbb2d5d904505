-- The invoices after all changes, aged to the end of the feed.
WITH latest AS (
    SELECT * FROM invoice_changes
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT DISTINCT * FROM invoices ANTI JOIN latest USING (invoice_no)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_type, changed_at) FROM latest WHERE change_type != 'D'
)
SELECT *, CASE WHEN status = 'PAID' THEN invoice_amt ELSE 0 END AS paid_amt,
       CASE WHEN due_date > DATE '2025-03-31' THEN 0 ELSE DATE '2025-03-31' - due_date END::INTEGER AS overdue_days
FROM merged
