-- The documents hit by 500 evenly spaced points. Lengths are scaled by 500 to stay exact.
WITH laid_out AS (
    SELECT doc_no, gl_account, amount_lc, sum(abs(amount_lc)) OVER (ORDER BY doc_no) AS cumulative_amt
    FROM (SELECT DISTINCT * FROM journal_entries)
    WHERE amount_lc != 0
), points AS (
    SELECT k::INTEGER * (SELECT max(cumulative_amt) FROM laid_out) AS scaled FROM range(1, 501) AS steps (k)
)
SELECT doc_no, gl_account, amount_lc, cumulative_amt, count(*)::INTEGER AS hits
FROM points
ASOF JOIN laid_out ON scaled <= cumulative_amt * 500
GROUP BY ALL
