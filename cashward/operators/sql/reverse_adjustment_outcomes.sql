-- uses: lone_reversals
WITH checked AS (
    SELECT *, if(alone = 'REVERSED' AND is_closed, 'PERIOD_ERROR', alone) AS own FROM lone_reversals
), judged AS (
    SELECT *, if(own = 'REVERSED' AND count(*) OVER (PARTITION BY book_id, end_year, own) > 1,
                 'NUMBER_CONFLICT', own) AS status
    FROM checked
)
SELECT book_id, year_id, status, if(status = 'REVERSED', doc_number, NULL) AS doc_number,
       if(status = 'REVERSED', sequence, NULL) AS reversed_sequence
FROM judged
