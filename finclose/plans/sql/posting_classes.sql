-- Whether each posting is revenue or expense.
SELECT doc_no, gl_account, starts_with(gl_account, '4')::INTEGER AS is_revenue, 1 - is_revenue AS is_expense
FROM journal_entries
