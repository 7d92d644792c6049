-- uses: lone_reversals, gl_lines
WITH checked AS (
    SELECT *, CASE WHEN alone IS NULL THEN 'UNKNOWN_YEAR' WHEN is_closed THEN alone
                   ELSE 'ALREADY_OPEN' END AS own
    FROM (SELECT DISTINCT book_id, request_yearperiod_id AS year_id
          FROM yearrequest WHERE request_action = 'reopen')
    LEFT JOIN lone_reversals USING (book_id, year_id)
), judged AS (
    SELECT *, if(own = 'REVERSED' AND count(*) OVER (PARTITION BY book_id, end_year, own) > 1,
                 'NUMBER_CONFLICT', own) AS status
    FROM checked
)
SELECT j.book_id, year_id, status, if(status = 'REVERSED', j.doc_number, NULL) AS doc_number,
       g.sequence AS reversed_sequence, count(line_id) AS line_count,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS credit_total,
       nullif(status, 'UNKNOWN_YEAR') IN ('PERIOD_ERROR', 'NUMBER_CONFLICT') AS closed_after
FROM judged j
LEFT JOIN gl_lines g
    ON g.book_id = j.book_id AND g.sequence = if(status = 'REVERSED', j.sequence, NULL)
GROUP BY ALL
