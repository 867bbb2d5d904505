-- The postings as they are read.
SELECT doc_no, post_date, gl_account, cost_centre, profit_centre, amount_lc, doc_type, cleared,
       company_code, currency, invoice_no, corrects_doc_no, line_text, entered_at
FROM journal_entries
