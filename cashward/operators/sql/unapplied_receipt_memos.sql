-- uses: items, stream_receipt_guard
SELECT book_id, item_id, i.party_id, doc_number, i.dist_date, i.amount,
       min(receipt_id) AS receipt_id
FROM stream_receipt_guard JOIN items i USING (book_id, item_id)
WHERE side = 'AR'
GROUP BY ALL
