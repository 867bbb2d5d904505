-- Each account's uncleared postings by ageing bucket.
SELECT gl_account, gl_desc,
       coalesce(sum(amount_lc) FILTER (age <= 0), 0) AS "current",
       coalesce(sum(amount_lc) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(amount_lc) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(amount_lc) FILTER (age > 60), 0) AS over_60,
       count(*) AS item_count, min(post_date) AS oldest_date
FROM (SELECT *, DATE '2024-12-31' - post_date AS age FROM journal_entries WHERE cleared = 'N')
LEFT JOIN gl_accounts USING (gl_account)
GROUP BY gl_account, gl_desc
