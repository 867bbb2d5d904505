-- The invoices whose revenue was not booked within three days.
SELECT DISTINCT invoice_no, post_date, profit_centre, invoice_amt
FROM invoices
WHERE post_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM journal_entries AS booked
    WHERE booked.invoice_no = invoices.invoice_no AND starts_with(gl_account, '4')
      AND booked.post_date - invoices.post_date BETWEEN 0 AND 3
)
