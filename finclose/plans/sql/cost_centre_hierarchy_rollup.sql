-- The expense of each cost centre and of all centres below it.
WITH RECURSIVE paths (member, head) AS (
    SELECT cost_centre, cost_centre FROM cost_centres
    UNION
    SELECT member, parent_centre
    FROM paths JOIN cost_centres ON head = cost_centre
    WHERE parent_centre IN (SELECT cost_centre FROM cost_centres)
), own AS (
    SELECT cost_centre AS member, sum(abs(amount_lc)) AS expense, count(*) AS postings
    FROM journal_entries
    WHERE NOT starts_with(gl_account, '4')
    GROUP BY ALL
)
SELECT head AS cost_centre, (SELECT count(*) - 1 FROM paths AS up WHERE up.member = paths.head)::INTEGER AS depth,
       count(*) AS centre_count, coalesce(sum(expense) FILTER (member = head), 0) AS own_expense,
       coalesce(sum(expense), 0) AS group_expense, coalesce(sum(postings), 0)::BIGINT AS group_postings
FROM paths
LEFT JOIN own USING (member)
GROUP BY head
