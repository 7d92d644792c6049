-- uses: gl_lines
SELECT book_id, sequence, count(*) AS line_count, coalesce(sum(amount), 0) AS imbalance,
       count(*) - count(amount) AS null_amounts,
       count(*) FILTER (NOT is_known_account OR account_id = -1) AS bad_accounts,
       min(dist_date) AS first_date
FROM gl_lines
GROUP BY book_id, sequence
HAVING imbalance <> 0 OR null_amounts > 0 OR bad_accounts > 0
