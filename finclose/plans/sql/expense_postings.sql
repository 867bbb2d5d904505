-- The postings behind the expense figures.
SELECT doc_no, post_date, strftime(post_date, 'P%m/%Y') AS period, gl_account, gl_desc, cost_centre,
       amount_lc, doc_type
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
WHERE NOT starts_with(gl_account, '4')
