-- What closing each requested year would do if it were the only target.
-- uses: lone_adjustments
SELECT * REPLACE (
           CASE WHEN alone IS NULL THEN 'UNKNOWN_YEAR' WHEN is_closed THEN 'ALREADY_CLOSED'
                ELSE alone END AS alone)
FROM (SELECT DISTINCT book_id, request_yearperiod_id AS year_id
      FROM yearrequest WHERE request_action = 'close')
LEFT JOIN lone_adjustments USING (book_id, year_id)
