-- Documents that repeat one of at most seven days before.
SELECT doc_no, lag(doc_no) OVER alike AS earlier_doc_no,
       (post_date - lag(post_date) OVER alike)::INTEGER AS days_apart, gl_account, amount_lc
FROM (SELECT DISTINCT * FROM journal_entries)
WHERE post_date IS NOT NULL AND gl_account IS NOT NULL AND amount_lc != 0 AND corrects_doc_no IS NULL
WINDOW alike AS (PARTITION BY gl_account, cost_centre, profit_centre, amount_lc ORDER BY post_date, doc_no)
QUALIFY days_apart <= 7
