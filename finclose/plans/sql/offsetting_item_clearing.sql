-- Pairs of uncleared documents that cancel each other.
WITH items AS (
    SELECT doc_no, coalesce(company_code, '1000') AS company, gl_account, amount_lc, abs(amount_lc) AS cleared_amt,
           row_number() OVER (PARTITION BY company, gl_account, amount_lc ORDER BY post_date, doc_no) AS turn
    FROM (SELECT DISTINCT * FROM journal_entries)
    WHERE cleared = 'N'
)
SELECT credit.doc_no AS credit_doc_no, debit.doc_no AS debit_doc_no, company AS company_code, gl_account, cleared_amt
FROM items AS credit
JOIN items AS debit USING (company, gl_account, cleared_amt, turn)
WHERE credit.amount_lc > 0 AND debit.amount_lc < 0
