-- Each profit centre's receivables after all changes.
WITH latest AS (
    SELECT * FROM invoice_changes
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT DISTINCT * FROM invoices ANTI JOIN latest USING (invoice_no)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_type, changed_at) FROM latest WHERE change_type != 'D'
)
SELECT profit_centre, count(*) AS invoice_count, coalesce(sum(invoice_amt), 0) AS total_ar,
       coalesce(sum(invoice_amt) FILTER (status = 'OVERDUE'), 0) AS total_overdue,
       round_even(coalesce(sum(invoice_amt) FILTER (status = 'PAID'), 0)::DOUBLE
                  / nullif(sum(invoice_amt), 0)::DOUBLE * 100 * 10, 0) / 10 AS collection_rate
FROM merged
GROUP BY profit_centre
