-- Each delivered journal line as a typed posting, or the reason for refusing it.
WITH split AS (
    SELECT line_id, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){8}') AS is_record,
           [CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)] AS texts
    FROM journal_extract
    WHERE raw_line NOT IN ('', 'doc_no,post_date,gl_account,cost_centre,profit_centre,amount_lc,doc_type,cleared')
), named AS (
    SELECT line_id, is_record,
           nullif(texts[1], '') AS doc_no_text,
           nullif(texts[2], '') AS post_date_text,
           nullif(texts[3], '') AS gl_account_text,
           nullif(texts[4], '') AS cost_centre_text,
           nullif(texts[5], '') AS profit_centre_text,
           nullif(texts[6], '') AS amount_lc_text,
           nullif(texts[7], '') AS doc_type_text,
           nullif(texts[8], '') AS cleared_text
    FROM split
), judged AS (
    SELECT *,
           CASE WHEN NOT is_record THEN 'malformed'
                WHEN doc_no_text IS NULL THEN 'missing_key'
                WHEN post_date_text IS NOT NULL AND NOT coalesce(
                     length(post_date_text) = 10 AND try_cast(post_date_text AS DATE)::VARCHAR = post_date_text, false)
                     THEN 'bad_date'
                WHEN NOT regexp_full_match(amount_lc_text, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_amount'
           END AS reject_reason
    FROM named
)
SELECT line_id,
       CASE WHEN reject_reason IS NULL THEN doc_no_text END AS doc_no,
       CASE WHEN reject_reason IS NULL THEN try_cast(post_date_text AS DATE) END AS post_date,
       CASE WHEN reject_reason IS NULL THEN gl_account_text END AS gl_account,
       CASE WHEN reject_reason IS NULL THEN cost_centre_text END AS cost_centre,
       CASE WHEN reject_reason IS NULL THEN profit_centre_text END AS profit_centre,
       CASE WHEN reject_reason IS NULL THEN try_cast(amount_lc_text AS DECIMAL(18, 2)) END AS amount_lc,
       CASE WHEN reject_reason IS NULL THEN doc_type_text END AS doc_type,
       CASE WHEN reject_reason IS NULL THEN cleared_text END AS cleared,
       reject_reason
FROM judged
