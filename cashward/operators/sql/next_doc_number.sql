-- uses: eligible_years, gl_lines
WITH greatest_numbers AS (
    SELECT y.book_id, year_id, year(end_date) AS end_year, max(doc_number) AS last_doc_number
    FROM eligible_years y
    LEFT JOIN gl_lines g ON g.book_id = y.book_id AND is_adjustment
        AND starts_with(doc_number[8:], year(end_date)::VARCHAR)
    GROUP BY ALL
)
SELECT book_id, year_id, last_doc_number,
       format('CSHACC-{}-{:03d}', end_year,
              (right('0' || coalesce(regexp_extract(last_doc_number, '-(\d+)$', 1), ''), 3)::INT
                  + 1) % 1000) AS doc_number
FROM greatest_numbers
