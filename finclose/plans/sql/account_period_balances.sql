-- Opening balance, movements and closing balance of every company, account and month.
WITH postings AS (
    SELECT coalesce(company_code, '1000') AS company, gl_account AS account,
           date_trunc('month', post_date)::DATE AS posted_in, amount_lc
    FROM journal_entries
    WHERE post_date IS NOT NULL
), grid AS (
    SELECT company AS company_code, account AS gl_account,
           unnest(generate_series(min(posted_in), (SELECT max(posted_in) FROM postings), INTERVAL 1 MONTH)) AS first_day
    FROM postings
    GROUP BY company, account
), movements AS (
    SELECT company_code, gl_account, first_day,
           coalesce(sum(amount_lc) FILTER (amount_lc > 0), 0) AS credit_total,
           coalesce(sum(-amount_lc) FILTER (amount_lc < 0), 0) AS debit_total, count(posted_in) AS posting_count
    FROM grid
    LEFT JOIN postings ON company = company_code AND account IS NOT DISTINCT FROM gl_account AND posted_in = first_day
    GROUP BY ALL
)
SELECT company_code, gl_account, strftime(first_day, 'P%m/%Y') AS period,
       coalesce(sum(credit_total - debit_total) OVER earlier, 0) AS opening_balance, credit_total, debit_total,
       opening_balance + credit_total - debit_total AS closing_balance, posting_count
FROM movements
WINDOW earlier AS (
    PARTITION BY company_code, gl_account ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
