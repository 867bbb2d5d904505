-- Each profit centre's collection rate against the target.
SELECT profit_centre,
       round_even(coalesce(sum(invoice_amt) FILTER (status = 'PAID'), 0)::DOUBLE
                  / nullif(sum(invoice_amt), 0)::DOUBLE * 100 * 10, 0) / 10 AS collection_rate,
       round_even(collection_rate, 0)::HUGEINT || '%' AS rate_label,
       80::DOUBLE AS target_pct, collection_rate >= 80 AS meets_target
FROM invoices
GROUP BY profit_centre
