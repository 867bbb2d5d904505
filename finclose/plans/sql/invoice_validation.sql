-- Each invoice and rule that it breaks.
WITH checked AS (
    SELECT invoice_no,
           unnest([
               CASE WHEN copies > 1 THEN 'repeated' END,
               CASE WHEN post_date IS NULL OR due_date IS NULL THEN 'missing_date' END,
               CASE WHEN coalesce(invoice_amt, 0) <= 0 THEN 'bad_amount' END,
               CASE WHEN coalesce(status, '') NOT IN ('OPEN', 'PAID', 'OVERDUE') THEN 'unknown_status' END,
               CASE WHEN due_date < post_date THEN 'due_before_posting' END,
               CASE WHEN status = 'OVERDUE' AND due_date >= DATE '2024-12-31' THEN 'overdue_not_due' END,
               CASE WHEN status = 'OPEN' AND due_date < DATE '2024-12-31' THEN 'open_past_due' END,
               CASE WHEN status = 'PAID' AND paid_date IS NULL THEN 'paid_without_date' END
           ]) AS rule,
           profit_centre, invoice_amt
    FROM (SELECT *, count(*) AS copies FROM invoices GROUP BY ALL)
)
SELECT * FROM checked WHERE rule IS NOT NULL
