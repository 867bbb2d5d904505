-- Every status that each invoice has had, and when.
WITH records AS (
    SELECT invoice_no, changed_at, change_id, change_type, status FROM invoice_changes
    UNION
    SELECT invoice_no, NULL, NULL, 'I', status FROM invoices
), turning_points AS (
    SELECT * FROM records
    WINDOW timeline AS (PARTITION BY invoice_no ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY change_type = 'D' OR lag(change_type, 1, 'D') OVER timeline = 'D'
         OR lag(status) OVER timeline IS DISTINCT FROM status
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY invoice_no ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
    FROM turning_points
)
SELECT invoice_no,
       row_number() OVER (PARTITION BY invoice_no ORDER BY changed_at NULLS FIRST, change_id)::INTEGER AS version_no,
       status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans
WHERE change_type != 'D'
