-- The three cost centres that spent most in each month.
WITH centres AS (
    SELECT strftime(post_date, 'P%m/%Y') AS period, cost_centre, sum(abs(amount_lc)) AS total_expense
    FROM journal_entries
    WHERE NOT starts_with(gl_account, '4') AND post_date IS NOT NULL AND amount_lc IS NOT NULL
    GROUP BY ALL
)
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY total_expense DESC, cost_centre)::INTEGER AS expense_rank,
       cost_centre, total_expense,
       total_expense::DOUBLE / nullif(sum(total_expense) OVER (PARTITION BY period), 0)::DOUBLE * 100 AS share_pct
FROM centres
QUALIFY expense_rank <= 3
