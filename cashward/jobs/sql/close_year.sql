-- uses: lone_closes, taken_sequences
WITH judged AS (
    SELECT *, if(alone = 'CREATED' AND count(*) OVER (PARTITION BY book_id, end_year, alone) > 1,
                 'NUMBER_CONFLICT', alone) AS status
    FROM lone_closes
)
SELECT book_id, year_id, status, if(status = 'CREATED', doc_number, NULL) AS doc_number,
       if(status = 'CREATED',
          last_sequence + row_number() OVER (PARTITION BY book_id, status ORDER BY year_id),
          NULL) AS sequence,
       if(status = 'CREATED', line_count, 0) AS line_count,
       if(status = 'CREATED', credit_total, 0) AS credit_total,
       nullif(status, 'UNKNOWN_YEAR')
           IN ('CREATED', 'NOT_ELIGIBLE', 'NO_ADJUSTMENT', 'ALREADY_CLOSED') AS closed_after
FROM judged LEFT JOIN taken_sequences USING (book_id)
