-- The matches of postings between two of the group's companies that do not cancel in every month.
WITH postings AS (
    SELECT DISTINCT posting_id, coalesce(company_code, '1000') AS company, coalesce(currency, 'INR') AS currency,
           least(company, partner_company) AS company_a, greatest(company, partner_company) AS company_b,
           trade_id, if(trade_id IS NULL, abs(amount_dc), NULL) AS size, last_day(post_date) AS month, amount_dc
    FROM group_postings
    WHERE amount_dc != 0 AND company != partner_company
      AND company IN ('1000', '2140', '2170', '3310', '5260')
      AND partner_company IN ('1000', '2140', '2170', '3310', '5260')
), by_month AS (
    SELECT *, sum(amount_dc) OVER (PARTITION BY company_a, company_b, currency, trade_id, size, month) AS month_net
    FROM postings
)
SELECT min(posting_id) AS first_posting_id, company_a, company_b, currency, trade_id,
       CASE WHEN sum(amount_dc) = 0 THEN 'period_differs'
            WHEN min(company) = max(company) THEN 'one_sided'
            ELSE 'amount_differs'
       END AS finding,
       count(*) AS posting_count, sum(if(company = company_a, amount_dc, 0)) AS amount_a,
       sum(if(company = company_b, amount_dc, 0)) AS amount_b, sum(amount_dc) AS difference
FROM by_month
GROUP BY company_a, company_b, currency, trade_id, size
HAVING bool_or(month_net != 0)
