-- The postings behind the revenue figures.
SELECT doc_no, post_date, strftime(post_date, 'P%m/%Y') AS period, gl_account, gl_desc, profit_centre,
       amount_lc, doc_type
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
WHERE starts_with(gl_account, '4')
