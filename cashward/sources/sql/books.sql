-- Every book that has settings or years.
SELECT book_id FROM metric UNION SELECT book_id FROM yearperiod
