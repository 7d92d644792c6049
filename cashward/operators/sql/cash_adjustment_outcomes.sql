-- uses: lone_adjustments
WITH judged AS (
    SELECT *, if(alone = 'CREATED' AND count(*) OVER (PARTITION BY book_id, end_year, alone) > 1,
                 'NUMBER_CONFLICT', alone) AS status
    FROM lone_adjustments
)
SELECT book_id, year_id, status, if(status = 'CREATED', doc_number, NULL) AS doc_number,
       if(status = 'CREATED', line_count, 0) AS line_count
FROM judged
