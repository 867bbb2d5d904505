-- The words of each document that lie in a window of 50 words which an earlier document also has.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
           unnest([md5(array_to_string(words[n:n + 49], ' ')) FOR n IN range(1, len(words) - 48)]) AS digest
    FROM split
), repeats AS (
    SELECT doc_id, place, true AS opens_repeat FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest)
), judged AS (
    SELECT doc_id, place, word,
           count(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS is_removed
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
