-- Each document and rule that it breaks.
WITH checked AS (
    SELECT doc_no,
           unnest([
               CASE WHEN copies > 1 THEN 'repeated' END,
               CASE WHEN post_date IS NULL THEN 'missing_date' END,
               CASE WHEN amount_lc IS NULL THEN 'missing_amount' END,
               CASE WHEN gl_accounts.gl_account IS NULL THEN 'unknown_account' END,
               CASE WHEN cost_centres.cost_centre IS NULL THEN 'unknown_cost_centre' END,
               CASE WHEN coalesce(doc_type, '') NOT IN ('SA', 'DR', 'KR', 'AB') THEN 'unknown_doc_type' END,
               CASE WHEN coalesce(cleared, '') NOT IN ('Y', 'N') THEN 'bad_cleared' END
           ]) AS rule,
           copies, amount_lc
    FROM (SELECT *, count(*) AS copies FROM journal_entries GROUP BY ALL) AS documents
    LEFT JOIN gl_accounts ON documents.gl_account = gl_accounts.gl_account
    LEFT JOIN cost_centres ON documents.cost_centre = cost_centres.cost_centre
)
SELECT * FROM checked WHERE rule IS NOT NULL
