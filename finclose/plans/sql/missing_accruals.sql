-- Expense posted in each month from June to November 2024 but not in December, with its monthly mean.
SELECT coalesce(company_code, '1000') AS company_code, gl_account, cost_centre,
       -((-(sum(amount_lc) * 100)::HUGEINT + 3) // 6)::DECIMAL(30, 0) * 0.01 AS proposed_amt
FROM (SELECT DISTINCT * FROM journal_entries)
WHERE NOT starts_with(gl_account, '4') AND post_date BETWEEN DATE '2024-06-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3
HAVING list_sort(list(DISTINCT month(post_date))) = [6, 7, 8, 9, 10, 11] AND sum(amount_lc) < 0
