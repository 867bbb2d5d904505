-- The combinations of account and centres with at least one in 2,000 postings.
SELECT gl_account, cost_centre, profit_centre, count(*) AS posting_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_postings
FROM journal_entries
WHERE gl_account IS NOT NULL AND cost_centre IS NOT NULL AND profit_centre IS NOT NULL
GROUP BY gl_account, cost_centre, profit_centre
QUALIFY posting_estimate * 2000 >= total_postings
