-- Fiscal years under the library's column names.
SELECT book_id, yearperiod_id AS year_id, yearperiod_start AS start_date,
       yearperiod_end AS end_date, yearperiod_closed AS is_closed
FROM yearperiod
