-- Documents more than twenty median deviations above their account's median size.
WITH postings AS (
    SELECT DISTINCT doc_no, gl_account, amount_lc FROM journal_entries WHERE amount_lc IS NOT NULL
), medians AS (
    SELECT gl_account, list_sort(list(abs(amount_lc)))[(count(*) + 1) // 2] AS median_size
    FROM postings GROUP BY gl_account
), spreads AS (
    SELECT gl_account, median_size,
           list_sort(list(abs(abs(amount_lc) - median_size)))[(count(*) + 1) // 2] AS median_deviation
    FROM postings JOIN medians USING (gl_account)
    GROUP BY gl_account, median_size
)
SELECT doc_no, gl_account, amount_lc, median_size, median_deviation
FROM postings
JOIN spreads USING (gl_account)
WHERE median_deviation > 0 AND abs(amount_lc) > median_size + 20 * median_deviation::DECIMAL(28, 2)
