-- Each month's expense by centre before and after twenty cycles of allocation.
WITH RECURSIVE direct AS (
    SELECT strftime(post_date, 'P%m/%Y') AS period, cost_centre, coalesce(sum(abs(amount_lc)), 0) AS expense
    FROM journal_entries
    WHERE NOT starts_with(gl_account, '4') AND post_date IS NOT NULL AND cost_centre IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT sender_centre, receiver_centre, weight / sum(weight) OVER (PARTITION BY sender_centre) AS share
    FROM allocation_rules
    WHERE receiver_centre IS NOT NULL AND weight > 0
), holdings (step, period, cost_centre, held) AS (
    SELECT 0, period, cost_centre, expense::DOUBLE FROM direct
    UNION ALL
    SELECT step + 1, period, coalesce(receiver_centre, cost_centre), sum(held * coalesce(share, 1))
    FROM holdings LEFT JOIN shares ON cost_centre = sender_centre
    WHERE step < 20
    GROUP BY ALL
), listed AS (
    SELECT period, cost_centre FROM direct
    UNION
    SELECT unnest((SELECT list(DISTINCT period) FROM direct)), party
    FROM (SELECT unnest([sender_centre, receiver_centre]) AS party FROM shares)
)
SELECT period, cost_centre, coalesce(expense, 0) AS direct_expense, coalesce(held, 0) AS final_expense
FROM listed
LEFT JOIN direct USING (period, cost_centre)
LEFT JOIN (SELECT * FROM holdings WHERE step = 20) USING (period, cost_centre)
