-- Both ledgers in the group currency by period and account, less the postings between the group's companies.
WITH quotes AS (
    SELECT currency, rate_date, arg_max(rate, rate_id) AS rate
    FROM exchange_rates
    WHERE rate > 0 AND rate_date IS NOT NULL AND currency != 'INR'
    GROUP BY currency, rate_date
), postings AS (
    SELECT doc_no, NULL AS posting_id, post_date, gl_account, currency, amount_lc AS amount, false AS is_internal
    FROM journal_entries
    UNION
    SELECT NULL, posting_id, post_date, gl_account, currency, amount_dc,
           len(list_intersect([coalesce(company_code, '1000'), partner_company],
                              ['1000', '2140', '2170', '3310', '5260'])) = 2
    FROM group_postings
), translated AS (
    SELECT strftime(post_date, 'P%m/%Y') AS period, gl_account, is_internal,
           if(coalesce(postings.currency, 'INR') = 'INR', 1, rate)::DECIMAL(12, 6) AS factor,
           amount::DECIMAL(24, 2) * factor AS exact,
           coalesce(round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2), 0) AS worth
    FROM postings ASOF LEFT JOIN quotes ON postings.currency = quotes.currency AND post_date >= rate_date
)
SELECT period, 'account' AS line_kind, gl_account, sum(worth) AS combined_amt,
       sum(if(is_internal, -worth, 0)) AS elimination_amt, sum(if(is_internal, 0, worth)) AS consolidated_amt,
       count(*) - count(factor) AS untranslated_count
FROM translated
GROUP BY period, gl_account
UNION ALL
SELECT period, 'difference', NULL, 0, sum(if(is_internal, worth, 0)), sum(if(is_internal, worth, 0)), 0
FROM translated
GROUP BY period
