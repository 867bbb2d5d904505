-- Account balances in millions with their labels.
SELECT gl_account, gl_desc, sum(amount_lc)::DOUBLE / 1e6 AS balance_m, balance_m >= 0 AS is_non_negative,
       printf('₹%.1fM', balance_m) AS balance_label
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
GROUP BY gl_account, gl_desc
ORDER BY sum(amount_lc) NULLS LAST, gl_account NULLS LAST
