-- Every company's account balances.
SELECT coalesce(company_code, '1000') AS company_code, gl_account, gl_desc, coalesce(sum(amount_lc), 0) AS balance,
       coalesce(sum(amount_lc) FILTER (cleared = 'N'), 0) AS uncleared_balance,
       count(*) AS posting_count, max(entered_at) AS last_entered_at
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
GROUP BY 1, 2, 3
