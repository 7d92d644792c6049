-- uses: items, applications
WITH summed AS (
    SELECT book_id, side, item_id, amount, paid, is_open,
           coalesce(CASE WHEN doc_type IN ('C', 'R')
               THEN (SELECT sum(target_paid) FROM applications WHERE NOT is_reversed
                     AND book_id = i.book_id AND side = i.side AND source_item_id = item_id)
               ELSE (SELECT sum(target_paid) FROM applications WHERE NOT is_reversed
                     AND book_id = i.book_id AND side = i.side AND target_item_id = item_id)
           END, 0) AS applied
    FROM items i
)
SELECT *, paid IS DISTINCT FROM applied AS paid_differs,
       coalesce(is_open IS NULL OR amount = paid AND is_open OR amount <> paid AND NOT is_open,
                false) AS flag_differs
FROM summed
WHERE paid_differs OR flag_differs
