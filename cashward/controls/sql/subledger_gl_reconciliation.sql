-- uses: weighted_items, gl_lines
WITH balances AS (
    SELECT book_id, side,
           (SELECT coalesce(sum(weight * balance), 0) FROM weighted_items
            WHERE book_id = b.book_id AND side = b.side AND is_open) AS subledger_balance,
           (SELECT coalesce(sum(if(account_role = 'ar', -amount, amount)), 0) FROM gl_lines
            WHERE book_id = b.book_id AND account_role = lower(b.side)) AS ledger_balance
    FROM (SELECT book_id, unnest(['AR', 'AP']) AS side
          FROM (SELECT book_id FROM weighted_items UNION SELECT book_id FROM gl_lines)) b
)
SELECT *, subledger_balance - ledger_balance AS difference FROM balances
