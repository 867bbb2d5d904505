-- Each account's balance, number of postings and mean posting size.
SELECT gl_account, gl_desc, sum(amount_lc) AS balance, count(doc_no) AS posting_count,
       sum(abs(amount_lc))::DOUBLE / count(amount_lc) AS avg_posting_amt
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
GROUP BY gl_account, gl_desc
ORDER BY gl_account NULLS LAST
