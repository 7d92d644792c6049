-- The four amounts of every cash year that has records for them.
-- uses: valued_items, valued_settlements
SELECT book_id, year_id, component, coalesce(sum(value), 0) AS amount FROM valued_items GROUP BY ALL
UNION ALL
SELECT book_id, year_id, component, coalesce(sum(value), 0) FROM valued_settlements GROUP BY ALL
