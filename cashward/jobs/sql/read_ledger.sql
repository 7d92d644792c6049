-- uses: items, dated_applications
WITH records AS (
    SELECT book_id, lower(side) || 'open' AS table_name, amount, dist_date AS day FROM items
    UNION ALL
    SELECT book_id, lower(side) || 'apply', target_paid, applied_date FROM dated_applications
    UNION ALL
    SELECT book_id, 'cashrcpt', cashrcpt_amount, cashrcpt_distdate
    FROM (SELECT DISTINCT * FROM cashrcpt)
    UNION ALL
    SELECT book_id, 'gltrans', gltrans_amount, gltrans_date FROM gltrans
)
SELECT book_id, table_name, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total,
       min(day) AS first_date, max(day) AS last_date, count(*) - count(day) AS undated_rows
FROM records
GROUP BY book_id, table_name
