-- Each document type's share of all postings.
SELECT doc_type,
       CASE doc_type WHEN 'SA' THEN 'GL Transfer' WHEN 'DR' THEN 'Customer Invoice'
                     WHEN 'KR' THEN 'Vendor Invoice' WHEN 'AB' THEN 'Asset Posting' END AS doc_desc,
       count(doc_no) AS "count",
       round_even(count(doc_no) / sum(count(doc_no)) OVER () * 100 * 10, 0) / 10 AS share_pct
FROM journal_entries
GROUP BY doc_type
