-- Every document with its account's balance after it.
SELECT doc_no, gl_account, post_date, amount_lc, row_number() OVER ledger AS line_no,
       sum(coalesce(amount_lc, 0)) OVER ledger AS running_balance
FROM (SELECT DISTINCT * FROM journal_entries)
WINDOW ledger AS (PARTITION BY gl_account ORDER BY post_date NULLS LAST, doc_no)
