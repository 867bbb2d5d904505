-- Expense in millions by cost centre and month name.
SELECT cost_centre,
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 1), 0)::DOUBLE / 1e6 AS "Jan",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 2), 0)::DOUBLE / 1e6 AS "Feb",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 3), 0)::DOUBLE / 1e6 AS "Mar",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 4), 0)::DOUBLE / 1e6 AS "Apr",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 5), 0)::DOUBLE / 1e6 AS "May",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 6), 0)::DOUBLE / 1e6 AS "Jun",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 7), 0)::DOUBLE / 1e6 AS "Jul",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 8), 0)::DOUBLE / 1e6 AS "Aug",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 9), 0)::DOUBLE / 1e6 AS "Sep",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 10), 0)::DOUBLE / 1e6 AS "Oct",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 11), 0)::DOUBLE / 1e6 AS "Nov",
       coalesce(sum(abs(amount_lc)) FILTER (month(post_date) = 12), 0)::DOUBLE / 1e6 AS "Dec"
FROM journal_entries
WHERE NOT starts_with(gl_account, '4') AND post_date IS NOT NULL
GROUP BY cost_centre
ORDER BY cost_centre NULLS LAST
