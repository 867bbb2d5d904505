-- Each period's totals after every quarter of entries that touched it.
WITH batches AS (
    SELECT date_trunc('quarter', entered_at)::DATE AS batch_start, strftime(post_date, 'P%m/%Y') AS period,
           count(*) AS batch_postings,
           coalesce(sum(amount_lc) FILTER (starts_with(gl_account, '4')), 0) AS revenue,
           coalesce(sum(abs(amount_lc)) FILTER (NOT starts_with(gl_account, '4')), 0) AS expense,
           coalesce(sum(amount_lc), 0) AS net
    FROM journal_entries
    GROUP BY ALL
)
SELECT batch_start, period, batch_postings, sum(revenue) OVER so_far AS total_revenue,
       sum(expense) OVER so_far AS total_expense, sum(net) OVER so_far AS net_profit
FROM batches
WINDOW so_far AS (PARTITION BY period ORDER BY batch_start)
