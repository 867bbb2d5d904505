-- The number and absolute amount of postings by document type.
SELECT doc_type,
       CASE doc_type WHEN 'SA' THEN 'GL Transfer' WHEN 'DR' THEN 'Customer Invoice'
                     WHEN 'KR' THEN 'Vendor Invoice' WHEN 'AB' THEN 'Asset Posting' END AS doc_desc,
       count(doc_no) AS "count", sum(abs(amount_lc)) AS total_amount
FROM journal_entries
GROUP BY doc_type
ORDER BY "count" DESC, doc_type NULLS LAST
