-- uses: active_adjustment, years, gl_lines
WITH adjusted AS (
    SELECT book_id, year_id, a.doc_number, max(created_at) AS adjusted_at
    FROM active_adjustment a JOIN gl_lines USING (book_id, sequence)
    GROUP BY ALL
)
SELECT book_id, year_id, a.doc_number, count(*) AS line_count,
       count(DISTINCT sequence) AS series_count,
       coalesce(sum(amount) FILTER (account_type IN ('R', 'E')), 0) AS income_effect
FROM adjusted a JOIN years USING (book_id, year_id) JOIN gl_lines USING (book_id)
WHERE NOT is_adjustment AND dist_date BETWEEN start_date AND end_date AND created_at > adjusted_at
GROUP BY ALL
