-- uses: years, last_period
WITH compared AS (
    SELECT y.book_id, y.year_id, y.start_date, y.end_date,
           bool_or(o.start_date <= y.end_date AND o.end_date >= y.start_date) AS is_overlapped,
           bool_or(o.start_date < y.start_date)
               AND NOT bool_or(y.start_date - 1 BETWEEN o.start_date AND o.end_date) AS has_gap,
           bool_or(year(o.end_date) = year(y.end_date)) AS shares_number
    FROM years y LEFT JOIN years o ON o.book_id = y.book_id AND o.year_id <> y.year_id
    GROUP BY y.book_id, y.year_id, y.start_date, y.end_date
), listed AS (
    SELECT book_id, year_id,
           unnest([if(is_overlapped, 'OVERLAP', NULL),
                   if(has_gap, 'GAP_BEFORE', NULL),
                   if(shares_number, 'SHARED_NUMBER', NULL),
                   CASE WHEN period_id IS NULL THEN 'NO_PERIODS'
                        WHEN p.end_date IS DISTINCT FROM y.end_date THEN 'LAST_PERIOD_OFF' END
           ]) AS problem,
           y.start_date, y.end_date
    FROM compared y LEFT JOIN last_period p USING (book_id, year_id)
)
SELECT * FROM listed WHERE problem IS NOT NULL
