-- The side systems' postings with ledger signs.
SELECT * REPLACE (CASE WHEN starts_with(gl_account, '4') THEN amount_lc ELSE -amount_lc END AS amount_lc)
FROM feeder_postings
