-- Each cost centre's monthly expense against its plan.
WITH actual AS (
    SELECT cost_centre, last_day(post_date) AS month_end, sum(abs(amount_lc)) AS amount
    FROM journal_entries
    WHERE NOT starts_with(gl_account, '4') AND post_date IS NOT NULL
    GROUP BY ALL
), planned AS (
    SELECT cost_centre, last_day(plan_month) AS month_end, sum(plan_amt) AS amount
    FROM plan_lines
    WHERE plan_month IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT coalesce(actual.cost_centre, planned.cost_centre) AS cost_centre,
           coalesce(actual.month_end, planned.month_end) AS month_end,
           coalesce(actual.amount, 0) AS actual_expense, coalesce(planned.amount, 0) AS planned_expense
    FROM actual
    FULL JOIN planned
      ON actual.cost_centre IS NOT DISTINCT FROM planned.cost_centre AND actual.month_end = planned.month_end
)
SELECT cost_centre, strftime(month_end, 'P%m/%Y') AS period, actual_expense, planned_expense,
       actual_expense - planned_expense AS variance,
       variance::DOUBLE / nullif(planned_expense, 0)::DOUBLE * 100 AS variance_pct,
       sum(variance) OVER (PARTITION BY cost_centre, year(month_end) ORDER BY month_end) AS ytd_variance
FROM compared
