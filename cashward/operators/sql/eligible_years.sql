-- uses: years
SELECT y.*, first_year.start_date AS first_start
FROM years y
JOIN metric enabled ON enabled.book_id = y.book_id AND enabled.metric_name = 'isCashAccEnabled'
JOIN metric chosen ON chosen.book_id = y.book_id AND chosen.metric_name = 'cashAccFirstYearPeriodId'
JOIN years first_year
    ON first_year.book_id = y.book_id AND first_year.year_id = chosen.metric_number
WHERE enabled.metric_flag AND y.start_date >= first_year.start_date
