-- The stored ledger must look as after one close that never stopped.
-- uses: years, close_year
SELECT book_id, year_id, if(closed_after, true, is_closed) AS is_closed,
       if(status = 'CREATED', 1, 0)::BIGINT AS new_entries, coalesce(line_count, 0) AS new_lines,
       coalesce(credit_total, 0) AS credit_total, doc_number
FROM years LEFT JOIN close_year USING (book_id, year_id)
