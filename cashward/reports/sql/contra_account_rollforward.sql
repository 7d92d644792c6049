-- uses: side_amounts
WITH opened AS (
    SELECT *, coalesce(sum(open_amount - settled_amount) OVER (
               PARTITION BY book_id, side ORDER BY start_date, year_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance
    FROM side_amounts
)
SELECT book_id, year_id, side, opening_balance, open_amount AS removed,
       settled_amount AS added_back,
       opening_balance + open_amount - settled_amount AS closing_balance,
       closing_balance < 0 AS overdrawn
FROM opened
