-- Every run of unused document numbers.
WITH used AS (
    SELECT DISTINCT try_cast(doc_no AS BIGINT) AS number
    FROM journal_entries
    WHERE regexp_full_match(doc_no, '[0-9]{1,18}')
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS gap_start, number - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count
FROM used
QUALIFY missing_count > 0
