SELECT DISTINCT ON (book_id, period_yearperiod_id)
       book_id, period_yearperiod_id AS year_id, period_id, period_end AS end_date,
       period_closed AS is_closed
FROM acctperiod
WHERE period_yearperiod_id IS NOT NULL
ORDER BY period_end DESC NULLS FIRST, period_id DESC
