-- Each group posting with the latest quote up to its date. An exact half cent goes to the even cent.
WITH quotes AS (
    SELECT currency, rate_date, arg_max(rate, rate_id) AS rate
    FROM exchange_rates
    WHERE rate > 0 AND rate_date IS NOT NULL AND currency != 'INR'
    GROUP BY currency, rate_date
), rated AS (
    SELECT posting_id, coalesce(company_code, '1000') AS company_code, post_date, gl_account,
           coalesce(postings.currency, 'INR') AS currency, amount_dc, rate_date,
           if(coalesce(postings.currency, 'INR') = 'INR', 1, rate)::DECIMAL(12, 6) AS rate
    FROM (SELECT DISTINCT * FROM group_postings) postings
    ASOF LEFT JOIN quotes ON postings.currency = quotes.currency AND post_date >= rate_date
)
SELECT * EXCLUDE (exact), round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2) AS group_amt
FROM (SELECT *, amount_dc::DECIMAL(24, 2) * rate AS exact FROM rated)
