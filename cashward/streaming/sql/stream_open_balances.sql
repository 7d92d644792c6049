-- uses: valued_items
SELECT book_id, year_id, component, coalesce(sum(value), 0) AS amount, count(*) AS item_count
FROM valued_items
GROUP BY ALL
