-- Each profit centre's booked revenue against its billed, paid and past-due amounts.
WITH booked AS (
    SELECT profit_centre, sum(amount_lc) FILTER (starts_with(gl_account, '4')) AS revenue
    FROM journal_entries GROUP BY profit_centre
), billed AS (
    SELECT profit_centre, sum(invoice_amt) AS invoiced, sum(invoice_amt) FILTER (status = 'PAID') AS paid,
           sum(invoice_amt) FILTER (due_date < DATE '2024-12-31' AND status IS DISTINCT FROM 'PAID') AS past_due
    FROM invoices GROUP BY profit_centre
)
SELECT coalesce(booked.profit_centre, billed.profit_centre) AS profit_centre, coalesce(revenue, 0) AS revenue,
       coalesce(invoiced, 0) AS invoiced, coalesce(paid, 0) AS paid, coalesce(past_due, 0) AS past_due
FROM booked
FULL JOIN billed ON booked.profit_centre IS NOT DISTINCT FROM billed.profit_centre
