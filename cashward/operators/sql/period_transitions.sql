-- uses: years, last_period
SELECT book_id, year_id, period_id,
       CASE WHEN period_id IS NULL OR y.is_closed THEN 'ERROR'
            WHEN p.is_closed THEN 'REOPEN_AND_CLOSE'
            ELSE 'ALREADY_OPEN' END AS action
FROM years y LEFT JOIN last_period p USING (book_id, year_id)
