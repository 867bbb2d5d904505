-- Each cost centre's total, number and mean of expense postings.
SELECT cost_centre,
       sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')) AS total_expense,
       count(doc_no) FILTER (NOT starts_with(gl_account, '4')) AS posting_count,
       total_expense::DOUBLE / count(amount_lc) FILTER (NOT starts_with(gl_account, '4')) AS avg_expense
FROM journal_entries
GROUP BY cost_centre
ORDER BY total_expense DESC NULLS LAST, cost_centre NULLS LAST
