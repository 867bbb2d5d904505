-- The documents entered per type in windows of a day that start every six hours.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, entered_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM journal_entries)
)
SELECT window_start, doc_type, count(*) AS posting_count, coalesce(sum(abs(amount_lc)), 0) AS total_amount,
       count(*) FILTER (post_date < date_trunc('month', entered_at)) AS backdated_count
FROM windowed
GROUP BY window_start, doc_type
