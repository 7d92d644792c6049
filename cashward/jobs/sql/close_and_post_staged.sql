-- uses: close_year, post_journal
SELECT book_id, 'CLOSE' AS origin, year_id AS origin_id, sequence, line_count, credit_total
FROM close_year WHERE status = 'CREATED'
UNION ALL
SELECT book_id, 'STAGED', sequence, sequence, line_count, credit_total
FROM post_journal WHERE status = 'POSTED'
