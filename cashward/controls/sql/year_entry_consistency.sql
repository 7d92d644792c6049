-- uses: eligible_years, adjustment_register, journal_lines
WITH counted AS (
    SELECT book_id, year_id, coalesce(is_closed, false) AS is_closed,
           (SELECT count(*) FROM adjustment_register
            WHERE book_id = y.book_id AND well_formed AND series_count = 1
              AND doc_number[8:11] = year(y.end_date)::VARCHAR) AS standing_entries,
           EXISTS (FROM journal_lines WHERE book_id = y.book_id AND year_id = y.year_id) AS is_due
    FROM eligible_years y
)
SELECT book_id, year_id, is_closed, standing_entries,
       CASE WHEN standing_entries > 1 THEN 'POSTED_TWICE'
            WHEN standing_entries = 1 AND NOT is_closed THEN 'LEFT_STANDING'
            WHEN standing_entries = 0 AND is_closed AND is_due THEN 'MISSING'
            ELSE 'OK' END AS finding
FROM counted
