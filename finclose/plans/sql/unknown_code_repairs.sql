-- The posted codes that the master data lacks, each with the listed code that it probably means.
WITH posted AS (
    SELECT unnest(['gl_account', 'cost_centre']) AS field, unnest([gl_account, cost_centre]) AS code, amount_lc
    FROM journal_entries
), listed (field, code) AS (
    SELECT 'gl_account', gl_account FROM gl_accounts
    UNION ALL
    SELECT 'cost_centre', cost_centre FROM cost_centres
), unlisted AS (
    SELECT field, code, count(*) AS posting_count, coalesce(sum(amount_lc), 0) AS net
    FROM posted
    ANTI JOIN listed USING (field, code)
    GROUP BY field, code
)
SELECT unlisted.field, unlisted.code, CASE WHEN count(*) = 1 THEN max(listed.code) END AS suggested_code,
       posting_count, net
FROM unlisted
LEFT JOIN listed
  ON listed.field = unlisted.field
 AND ltrim(upper(regexp_replace(listed.code, '\s', '', 'g')), '0')
     = ltrim(upper(regexp_replace(unlisted.code, '\s', '', 'g')), '0')
GROUP BY unlisted.field, unlisted.code, posting_count, net
