-- Each posting's account with its description.
SELECT doc_no, gl_account, gl_desc
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
