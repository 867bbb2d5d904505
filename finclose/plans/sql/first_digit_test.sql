-- The leading digits of each document type's amounts against Benford's law.
WITH types AS (
    SELECT doc_type, histogram(regexp_extract(amount_lc::VARCHAR, '[1-9]')) AS counts, count(*) AS type_count
    FROM (SELECT DISTINCT * FROM journal_entries)
    WHERE amount_lc != 0
    GROUP BY doc_type
), digits AS (
    SELECT *, unnest(range(1, 10))::INTEGER AS digit FROM types
)
SELECT doc_type, digit, coalesce(counts[digit::VARCHAR], 0)::BIGINT AS posting_count,
       posting_count / type_count AS observed_share, log10(1 + 1 / digit) AS expected_share,
       avg(abs(observed_share - expected_share)) OVER (PARTITION BY doc_type) AS mean_deviation
FROM digits
