-- The ten largest expense documents of each cost centre and year.
SELECT cost_centre, year(post_date)::INTEGER AS fiscal_year, row_number() OVER by_size::INTEGER AS size_rank,
       doc_no, post_date, gl_account, gl_desc, amount_lc, line_text
FROM (SELECT DISTINCT * FROM journal_entries)
LEFT JOIN gl_accounts USING (gl_account)
WHERE NOT starts_with(gl_account, '4') AND post_date IS NOT NULL AND amount_lc IS NOT NULL
WINDOW by_size AS (PARTITION BY cost_centre, year(post_date) ORDER BY abs(amount_lc) DESC, doc_no)
QUALIFY size_rank <= 10
