-- uses: items, applications, eligible_years
WITH records AS (
    SELECT book_id, lower(side) || 'open' AS table_name, item_id AS record_id,
           dist_date AS counted_date, doc_date AS other_date, amount
    FROM items
    UNION ALL
    SELECT book_id, 'arapply', application_id, dist_date, post_date, target_paid
    FROM applications WHERE side = 'AR' AND NOT is_reversed
)
SELECT book_id, year_id, table_name, record_id,
       if(counted_date BETWEEN start_date AND end_date, 'IN', 'OUT') AS direction,
       counted_date, other_date, amount
FROM records JOIN eligible_years USING (book_id)
WHERE (counted_date BETWEEN start_date AND end_date) <> (other_date BETWEEN start_date AND end_date)
