-- uses: eligible_years, gl_lines
WITH latest AS (
    SELECT book_id, year_id, stem || '-' || max(right(doc_number, 3)) AS doc_number
    FROM (SELECT *, 'CSHACC-' || year(end_date) AS stem FROM eligible_years)
    JOIN gl_lines USING (book_id)
    WHERE starts_with(doc_number, stem)
    GROUP BY book_id, year_id, stem
)
SELECT book_id, year_id, doc_number, min(sequence) AS sequence
FROM latest JOIN gl_lines USING (book_id, doc_number)
GROUP BY ALL
HAVING min(sequence) = max(sequence)
