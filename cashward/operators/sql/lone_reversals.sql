-- What reversing each year would do if it were open and the only target.
-- uses: years, eligible_years, active_adjustment, last_period
SELECT book_id, year_id, year(y.end_date) AS end_year, y.is_closed, doc_number, sequence,
       CASE WHEN first_start IS NULL THEN 'NOT_ELIGIBLE'
            WHEN sequence IS NULL THEN 'NOTHING_TO_REVERSE'
            WHEN period_id IS NULL THEN 'PERIOD_ERROR'
            ELSE 'REVERSED' END AS alone
FROM years y
LEFT JOIN eligible_years USING (book_id, year_id)
LEFT JOIN active_adjustment USING (book_id, year_id)
LEFT JOIN last_period USING (book_id, year_id)
