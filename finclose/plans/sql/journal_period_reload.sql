-- The stored fact's totals by period after December 2024 is reloaded.
SELECT strftime(post_date, 'P%m/%Y') AS period, count(*) AS posting_count,
       coalesce(sum(amount_lc), 0) AS net_amount, max(entered_at) AS last_entered_at
FROM journal_entries
WHERE entered_at < TIMESTAMP '2025-01-01' OR last_day(post_date) = DATE '2024-12-31'
GROUP BY ALL
