-- uses: gl_lines
WITH series AS (
    SELECT book_id, doc_number, count(DISTINCT sequence) AS series_count,
           min(sequence) AS first_sequence, max(sequence) AS last_sequence
    FROM gl_lines WHERE is_adjustment GROUP BY ALL
), residuals AS (
    SELECT book_id, doc_number, sum(abs(net)) AS residual
    FROM (SELECT book_id, doc_number, account_id, coalesce(sum(amount), 0) AS net
          FROM gl_lines WHERE is_adjustment GROUP BY ALL)
    GROUP BY ALL
)
SELECT book_id, doc_number, regexp_full_match(doc_number, 'CSHACC-\d{4}-\d{3}') AS well_formed,
       series_count, first_sequence, last_sequence, residual,
       CASE WHEN series_count = 1 THEN 'STANDING' WHEN residual = 0 THEN 'REVERSED'
            ELSE 'INCOMPLETE' END AS state
FROM series JOIN residuals USING (book_id, doc_number)
