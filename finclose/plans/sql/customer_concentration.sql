-- All customers ranked by unpaid amount, with their shares.
WITH exposure AS (
    SELECT customer_id, sum(invoice_amt) AS open_amt
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'PAID'
    GROUP BY customer_id
    HAVING open_amt > 0
)
SELECT *, row_number() OVER ranking AS exposure_rank,
       open_amt::DOUBLE / (sum(open_amt) OVER ())::DOUBLE * 100 AS share_pct,
       (sum(open_amt) OVER ranking)::DOUBLE / (sum(open_amt) OVER ())::DOUBLE * 100 AS cumulative_pct
FROM exposure
WINDOW ranking AS (ORDER BY open_amt DESC, customer_id)
