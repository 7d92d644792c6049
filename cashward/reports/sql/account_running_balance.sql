-- uses: gl_lines
SELECT book_id, line_id, account_id, dist_date AS line_date, amount,
       coalesce(sum(amount) FILTER (NOT is_adjustment) OVER so_far, 0) AS accrual_balance,
       coalesce(sum(amount) OVER so_far, 0) AS cash_balance
FROM gl_lines
WHERE account_id IS NOT NULL AND dist_date IS NOT NULL
WINDOW so_far AS (PARTITION BY book_id, account_id ORDER BY dist_date, sequence, line_id)
