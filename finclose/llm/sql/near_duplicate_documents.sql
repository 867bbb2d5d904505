-- Each document's number of five-word shingles, and the smallest id reached by similarities of 0.75 or more.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT own.doc_id, other.doc_id AS partner, count(*) AS in_both
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes own USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * in_both >= 75 * (own.n_shingles + other.n_shingles - in_both)
), reached AS (
    SELECT doc_id, doc_id AS partner FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, n_shingles, min(partner) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
