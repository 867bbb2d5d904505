-- Each cost centre and month over plan, with the posting that crossed it.
WITH plans AS (
    SELECT cost_centre, strftime(plan_month, 'P%m/%Y') AS period, sum(plan_amt) AS planned_expense
    FROM plan_lines
    GROUP BY ALL
    HAVING planned_expense > 0
), charges AS (
    SELECT cost_centre, strftime(post_date, 'P%m/%Y') AS period, doc_no, entered_at,
           sum(abs(amount_lc)) OVER (PARTITION BY cost_centre, period) AS actual_expense,
           sum(abs(amount_lc)) OVER (PARTITION BY cost_centre, period ORDER BY entered_at, doc_no) AS spent
    FROM (SELECT DISTINCT * FROM journal_entries)
    WHERE NOT starts_with(gl_account, '4')
)
SELECT cost_centre, period, planned_expense, actual_expense, doc_no, entered_at AS crossed_at
FROM charges
JOIN plans USING (cost_centre, period)
WHERE spent > planned_expense
QUALIFY row_number() OVER (PARTITION BY cost_centre, period ORDER BY entered_at, doc_no) = 1
