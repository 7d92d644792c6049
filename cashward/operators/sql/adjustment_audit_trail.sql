-- uses: valued_items, valued_settlements, items
SELECT book_id, year_id, component, item_id AS record_id, item_id, party_id, doc_type, doc_number,
       dist_date, value AS amount
FROM valued_items
WHERE value <> 0
UNION ALL
SELECT s.book_id, year_id, component, application_id, item_id, party_id, doc_type, doc_number,
       dist_date, value
FROM valued_settlements s
JOIN items t ON t.book_id = s.book_id AND t.side = s.side AND t.item_id = s.target_item_id
WHERE value <> 0
