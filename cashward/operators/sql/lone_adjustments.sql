-- What adjusting each year would do if it were the only target.
-- uses: years, next_doc_number, unapplied_receipt_memos, journal_lines, last_period
WITH entries AS (
    SELECT book_id, year_id, count(*) AS line_count, sum(greatest(amount, 0)) AS credit_total,
           bool_or(account_id IS NULL OR account_id = -1) AS lacks_account
    FROM journal_lines GROUP BY ALL
)
SELECT book_id, year_id, year(y.end_date) AS end_year, y.is_closed, doc_number, line_count,
       credit_total,
       CASE WHEN doc_number IS NULL THEN 'NOT_ELIGIBLE'
            WHEN book_id IN (SELECT book_id FROM unapplied_receipt_memos) THEN 'BLOCKED'
            WHEN line_count IS NULL THEN 'NO_ADJUSTMENT'
            WHEN y.is_closed OR period_id IS NULL THEN 'PERIOD_ERROR'
            WHEN lacks_account THEN 'ACCOUNT_ERROR'
            ELSE 'CREATED' END AS alone
FROM years y
LEFT JOIN next_doc_number USING (book_id, year_id)
LEFT JOIN entries USING (book_id, year_id)
LEFT JOIN last_period USING (book_id, year_id)
