-- Each posting's document type with its description.
SELECT doc_no, doc_type,
       CASE doc_type WHEN 'SA' THEN 'GL Transfer' WHEN 'DR' THEN 'Customer Invoice'
                     WHEN 'KR' THEN 'Vendor Invoice' WHEN 'AB' THEN 'Asset Posting' END AS doc_desc
FROM journal_entries
