-- Every correcting document with the root, size and net amount of its chain.
WITH RECURSIVE documents AS (
    SELECT DISTINCT doc_no, corrects_doc_no, amount_lc FROM journal_entries
), chains (doc_no, root_doc_no, depth, amount_lc) AS (
    SELECT doc_no, doc_no, 0, amount_lc
    FROM documents
    WHERE corrects_doc_no IS NULL OR corrects_doc_no NOT IN (SELECT doc_no FROM documents)
    UNION ALL
    SELECT documents.doc_no, root_doc_no, depth + 1, documents.amount_lc
    FROM chains JOIN documents ON corrects_doc_no = chains.doc_no
), measured AS (
    SELECT doc_no, root_doc_no, depth, count(*) OVER whole AS chain_postings,
           coalesce(sum(amount_lc) OVER whole, 0) AS chain_net
    FROM chains
    WINDOW whole AS (PARTITION BY root_doc_no)
)
SELECT doc_no, root_doc_no, depth, chain_postings, chain_net
FROM documents
LEFT JOIN measured USING (doc_no)
WHERE corrects_doc_no IS NOT NULL
