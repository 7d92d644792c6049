-- uses: years, gl_lines
SELECT book_id, year_id, account_id, account_type,
       sum(if(dist_date < start_date, amount, 0))::DECIMAL(38, 2) AS opening_balance,
       sum(if(in_year AND NOT is_adjustment, amount, 0))::DECIMAL(38, 2) AS accrual_activity,
       sum(if(in_year AND is_adjustment, amount, 0))::DECIMAL(38, 2) AS adjustment_activity,
       opening_balance + accrual_activity + adjustment_activity AS closing_balance
FROM (SELECT *, dist_date BETWEEN start_date AND end_date AS in_year
      FROM years JOIN gl_lines USING (book_id))
WHERE account_id IS NOT NULL AND amount IS NOT NULL
GROUP BY book_id, year_id, account_id, account_type
HAVING bool_or(dist_date <= end_date)
