-- uses: years
SELECT r.book_id, request_yearperiod_id AS year_id, count(*) OVER same_year AS request_count,
       request_id, request_action AS action,
       CASE WHEN y.year_id IS NULL THEN 'UNKNOWN_YEAR'
            WHEN request_action = 'close' AND is_closed IS NOT TRUE THEN 'CLOSE'
            WHEN request_action = 'reopen' AND is_closed THEN 'REOPEN'
            ELSE 'NONE' END AS work
FROM (SELECT DISTINCT * FROM yearrequest WHERE request_action IN ('close', 'reopen')) r
LEFT JOIN years y ON y.book_id = r.book_id AND y.year_id = request_yearperiod_id
WINDOW same_year AS (PARTITION BY r.book_id, request_yearperiod_id)
QUALIFY row_number() OVER (same_year ORDER BY request_time DESC, request_id DESC) = 1
