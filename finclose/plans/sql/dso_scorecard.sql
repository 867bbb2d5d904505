-- Each profit centre's billed and overdue amounts, mean days overdue and collection rate.
SELECT profit_centre, coalesce(sum(invoice_amt), 0) AS total_ar,
       coalesce(sum(invoice_amt) FILTER (status = 'OVERDUE'), 0) AS total_overdue,
       round_even(avg(overdue_days) * 10, 0) / 10 AS avg_overdue_days,
       round_even(coalesce(sum(invoice_amt) FILTER (status = 'PAID'), 0)::DOUBLE
                  / nullif(sum(invoice_amt), 0)::DOUBLE * 100 * 10, 0) / 10 AS collection_rate
FROM (
    SELECT *,
           CASE WHEN due_date > DATE '2024-12-31' THEN 0 ELSE DATE '2024-12-31' - due_date END::INTEGER AS overdue_days
    FROM invoices
)
GROUP BY profit_centre
ORDER BY profit_centre NULLS LAST
