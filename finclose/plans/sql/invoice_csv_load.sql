-- Each delivered invoice line as a typed invoice, or the reason for refusing it.
WITH split AS (
    SELECT line_id, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') AS is_record,
           [CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)] AS texts
    FROM invoice_extract
    WHERE raw_line NOT IN ('', 'invoice_no,post_date,due_date,profit_centre,invoice_amt,status')
), named AS (
    SELECT line_id, is_record,
           nullif(texts[1], '') AS invoice_no_text,
           nullif(texts[2], '') AS post_date_text,
           nullif(texts[3], '') AS due_date_text,
           nullif(texts[4], '') AS profit_centre_text,
           nullif(texts[5], '') AS invoice_amt_text,
           nullif(texts[6], '') AS status_text
    FROM split
), judged AS (
    SELECT *,
           CASE WHEN NOT is_record THEN 'malformed'
                WHEN invoice_no_text IS NULL THEN 'missing_key'
                WHEN post_date_text IS NOT NULL AND NOT coalesce(
                     length(post_date_text) = 10 AND try_cast(post_date_text AS DATE)::VARCHAR = post_date_text, false)
                     THEN 'bad_date'
                WHEN due_date_text IS NOT NULL AND NOT coalesce(
                     length(due_date_text) = 10 AND try_cast(due_date_text AS DATE)::VARCHAR = due_date_text, false)
                     THEN 'bad_date'
                WHEN NOT regexp_full_match(invoice_amt_text, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_amount'
           END AS reject_reason
    FROM named
)
SELECT line_id,
       CASE WHEN reject_reason IS NULL THEN invoice_no_text END AS invoice_no,
       CASE WHEN reject_reason IS NULL THEN try_cast(post_date_text AS DATE) END AS post_date,
       CASE WHEN reject_reason IS NULL THEN try_cast(due_date_text AS DATE) END AS due_date,
       CASE WHEN reject_reason IS NULL THEN profit_centre_text END AS profit_centre,
       CASE WHEN reject_reason IS NULL THEN try_cast(invoice_amt_text AS DECIMAL(18, 2)) END AS invoice_amt,
       CASE WHEN reject_reason IS NULL THEN status_text END AS status,
       reject_reason
FROM judged
