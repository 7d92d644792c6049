-- uses: weighted_items
SELECT book_id, side, item_id,
       min(item_id) OVER (PARTITION BY book_id, side, party_id, amount, match_number)
           AS original_item_id,
       party_id, match_number, amount, coalesce(if(is_open, balance, 0), 0) AS open_amount
FROM (SELECT *, translate(trim(doc_number, ' '), 'abcdefghijklmnopqrstuvwxyz',
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS match_number
      FROM weighted_items)
WHERE side || doc_type IN ('ARI', 'APV') AND party_id IS NOT NULL AND amount IS NOT NULL
  AND match_number <> ''
QUALIFY item_id > original_item_id
