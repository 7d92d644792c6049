-- uses: valued_settlements
SELECT book_id, year_id, component, coalesce(sum(value), 0) AS amount, count(*) AS application_count
FROM valued_settlements
GROUP BY ALL
