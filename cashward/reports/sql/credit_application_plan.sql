-- uses: weighted_items
WITH queued AS (
    SELECT *, sum(balance) OVER (
               PARTITION BY book_id, side, party_id, is_credit ORDER BY dist_date, item_id) AS upto
    FROM (SELECT *, doc_type IN ('C', 'R') AS is_credit FROM weighted_items)
    WHERE is_open AND (is_credit OR weight = 1) AND balance > 0 AND dist_date IS NOT NULL
)
SELECT book_id, side, c.item_id AS credit_item_id, b.item_id AS bill_item_id, party_id,
       least(c.upto, b.upto) - greatest(c.upto - c.balance, b.upto - b.balance) AS amount
FROM queued c JOIN queued b USING (book_id, side, party_id)
WHERE c.is_credit AND NOT b.is_credit
  AND c.upto - c.balance < b.upto AND b.upto - b.balance < c.upto
