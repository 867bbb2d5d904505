-- The fiscal period of each posting.
SELECT doc_no, post_date, year(post_date)::INTEGER AS fiscal_year, month(post_date)::INTEGER AS month_num,
       strftime(post_date, 'P%m/%Y') AS period, strftime(post_date, '%b-%Y') AS "month"
FROM journal_entries
