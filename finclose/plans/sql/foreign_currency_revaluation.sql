-- The uncleared foreign-currency items at the rate of their posting date and at that of the close.
WITH quotes AS (
    SELECT currency, rate_date, arg_max(rate, rate_id) AS rate
    FROM exchange_rates
    WHERE rate > 0 AND rate_date IS NOT NULL AND currency != 'INR'
    GROUP BY currency, rate_date
), closing AS (
    SELECT currency, arg_max(rate, rate_date) AS closing_rate FROM quotes WHERE rate_date <= '2024-12-31' GROUP BY 1
), items AS (
    SELECT DISTINCT * FROM group_postings LEFT JOIN closing USING (currency)
    WHERE cleared = 'N' AND amount_dc IS NOT NULL AND post_date <= '2024-12-31' AND currency != 'INR'
), valued AS (
    SELECT coalesce(company_code, '1000') AS company_code, items.currency, gl_account, amount_dc, rate,
           [round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2)
            FOR exact IN [amount_dc::DECIMAL(24, 2) * rate, amount_dc::DECIMAL(24, 2) * closing_rate]] AS worth
    FROM items ASOF LEFT JOIN quotes ON items.currency = quotes.currency AND post_date >= rate_date
)
SELECT company_code, currency, gl_account, count(rate) AS item_count, count(*) - count(rate) AS unrated_count,
       coalesce(sum(amount_dc) FILTER (rate > 0), 0) AS open_amt,
       coalesce(sum(worth[1]), 0) AS booked_value,
       coalesce(sum(worth[2]) FILTER (rate > 0), 0) AS closing_value,
       closing_value - booked_value AS unrealised_gain
FROM valued
GROUP BY company_code, currency, gl_account
