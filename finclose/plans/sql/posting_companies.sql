-- Each posting's company and currency with the defaults filled in.
SELECT doc_no, coalesce(company_code, '1000') AS company_code, coalesce(currency, 'INR') AS currency
FROM journal_entries
