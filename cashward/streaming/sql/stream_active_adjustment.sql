-- uses: gl_lines
WITH latest AS (
    SELECT book_id, stem[8:]::INT AS end_year,
           stem || '-' || max(right(doc_number, 3)) AS doc_number
    FROM (SELECT *, left(doc_number, 11) AS stem FROM gl_lines)
    WHERE regexp_matches(doc_number, '^CSHACC-\d{4}')
    GROUP BY book_id, stem
)
SELECT book_id, end_year, doc_number, count(DISTINCT sequence) AS series_count,
       if(series_count = 1, min(sequence), NULL) AS active_sequence
FROM latest LEFT JOIN gl_lines USING (book_id, doc_number)
GROUP BY book_id, end_year, doc_number
