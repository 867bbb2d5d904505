-- The journal after the side systems' latest postings are merged into it.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN starts_with(gl_account, '4') THEN amount_lc ELSE -amount_lc END AS amount_lc)
    FROM feeder_postings
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY delivery_id DESC) = 1
)
SELECT doc_no, post_date, gl_account, cost_centre, profit_centre, amount_lc, doc_type, cleared,
       CASE WHEN doc_no IN (SELECT doc_no FROM journal_entries) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM latest
UNION ALL
SELECT DISTINCT doc_no, post_date, gl_account, cost_centre, profit_centre, amount_lc, doc_type, cleared, 'kept'
FROM journal_entries
ANTI JOIN latest USING (doc_no)
