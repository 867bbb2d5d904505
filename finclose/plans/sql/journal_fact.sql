-- Every posting with its calendar, account description and revenue flags.
SELECT doc_no, post_date, strftime(post_date, 'P%m/%Y') AS period, year(post_date)::INTEGER AS fiscal_year,
       coalesce(company_code, '1000') AS company_code, gl_account, gl_desc, cost_centre, profit_centre,
       amount_lc, coalesce(currency, 'INR') AS currency, doc_type, cleared,
       strftime(post_date, '%b-%Y') AS "month", month(post_date)::INTEGER AS month_num,
       starts_with(gl_account, '4')::INTEGER AS is_revenue, (NOT starts_with(gl_account, '4'))::INTEGER AS is_expense
FROM journal_entries
LEFT JOIN gl_accounts USING (gl_account)
