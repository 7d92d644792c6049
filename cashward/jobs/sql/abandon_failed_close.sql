-- What reopening alone leaves. A reversal reuses its entry's number, so no counter moves.
-- uses: years, gl_lines, reopen_year, next_doc_number
WITH lines AS (
    SELECT book_id, dist_date, amount FROM gl_lines
    UNION ALL
    SELECT r.book_id, end_date, -amount
    FROM reopen_year r JOIN years USING (book_id, year_id)
    JOIN gl_lines g ON g.book_id = r.book_id AND g.sequence = r.reversed_sequence
)
SELECT y.book_id, year_id, coalesce(closed_after, y.is_closed, false) AS is_closed,
       count(dist_date) AS line_count, coalesce(sum(amount) FILTER (amount > 0), 0) AS credit_total,
       n.doc_number AS next_number
FROM years y
LEFT JOIN reopen_year USING (book_id, year_id)
LEFT JOIN next_doc_number n USING (book_id, year_id)
LEFT JOIN lines l ON l.book_id = y.book_id AND dist_date BETWEEN start_date AND end_date
GROUP BY y.book_id, year_id, closed_after, y.is_closed, n.doc_number
