-- uses: side_amounts, gl_lines
WITH booked AS (
    SELECT y.book_id, year_id, side, open_amount, settled_amount,
           coalesce(sum(if(side = 'AR', amount, -amount)), 0) AS accrual
    FROM side_amounts y
    LEFT JOIN gl_lines g ON g.book_id = y.book_id AND NOT is_adjustment
        AND account_type = if(side = 'AR', 'R', 'E') AND dist_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT book_id, year_id,
       r.accrual AS accrual_revenue, r.open_amount AS ar_open, r.settled_amount AS ar_settled,
       r.accrual - r.open_amount + r.settled_amount AS cash_revenue,
       e.accrual AS accrual_expense, e.open_amount AS ap_open, e.settled_amount AS ap_settled,
       e.accrual - e.open_amount + e.settled_amount AS cash_expense,
       cash_revenue - cash_expense AS cash_income
FROM booked r JOIN booked e USING (book_id, year_id)
WHERE r.side = 'AR' AND e.side = 'AP'
