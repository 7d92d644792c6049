-- uses: items, dated_applications, years
WITH records AS (
    SELECT book_id, lower(side) || 'open' AS table_name, item_id AS record_id,
           dist_date AS record_date
    FROM items
    UNION ALL
    SELECT book_id, lower(side) || 'apply', application_id, applied_date FROM dated_applications
)
SELECT book_id, table_name, record_id, year_id, record_date, start_date, end_date
FROM records JOIN years USING (book_id)
WHERE record_date BETWEEN start_date AND end_date
