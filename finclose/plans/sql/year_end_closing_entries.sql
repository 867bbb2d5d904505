-- The entries that empty every account into retained earnings.
WITH balances AS (
    SELECT coalesce(company_code, '1000') AS company_code, year(post_date)::INTEGER AS fiscal_year, gl_account,
           sum(amount_lc) AS balance
    FROM journal_entries
    WHERE post_date IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING balance != 0
)
SELECT company_code, fiscal_year, 'closing' AS entry_kind, gl_account,
       make_date(fiscal_year, 12, 31) AS entry_date, -balance AS entry_amt
FROM balances
UNION ALL
SELECT company_code, fiscal_year, 'retained_earnings', NULL, make_date(fiscal_year, 12, 31), sum(balance)
FROM balances
GROUP BY company_code, fiscal_year
