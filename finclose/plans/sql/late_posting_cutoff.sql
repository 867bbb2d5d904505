-- Each company's monthly profit at the close, and what later entries added.
WITH postings AS (
    SELECT *, last_day(post_date) + 5 AS closing_day, entered_at::DATE > closing_day AS is_late
    FROM journal_entries
    WHERE post_date IS NOT NULL
)
SELECT coalesce(company_code, '1000') AS company_code, strftime(post_date, 'P%m/%Y') AS period,
       coalesce(sum(amount_lc) FILTER (NOT is_late), 0) AS net_at_close,
       coalesce(sum(amount_lc) FILTER (is_late), 0) AS late_net,
       coalesce(sum(amount_lc), 0) AS final_net, count(*) FILTER (is_late) AS late_postings,
       (max(entered_at::DATE - closing_day) FILTER (is_late))::INTEGER AS max_days_late
FROM postings
GROUP BY 1, 2
