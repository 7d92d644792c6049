-- uses: books, audit_books, unapplied_receipt_memos, eligible_years, last_period
WITH due AS (
    SELECT book_id, period_id
    FROM eligible_years y LEFT JOIN last_period USING (book_id, year_id)
    WHERE y.end_date <= DATE '2025-06-30' AND y.is_closed IS NOT TRUE
), counted AS (
    SELECT book_id,
           (SELECT count(*) FROM audit_books WHERE book_id = b.book_id AND NOT passed)
               AS failed_checks,
           4 - (SELECT count(*) FROM metric JOIN accnt ON accnt_id = nullif(metric_number, -1)
                WHERE book_id = b.book_id AND metric_name IN (
                    'arCashAdjAccntId', 'revCashAdjAccntId', 'apCashAdjAccntId', 'expCashAdjAccntId'
                )) AS unusable_accounts,
           (SELECT count(*) FROM unapplied_receipt_memos WHERE book_id = b.book_id)
               AS blocking_memos,
           (SELECT count(*) FROM due WHERE book_id = b.book_id) AS years_due,
           (SELECT count(*) FROM due WHERE book_id = b.book_id AND period_id IS NULL)
               AS years_without_periods
    FROM books b
)
SELECT *, years_due > 0 AND failed_checks = 0 AND unusable_accounts = 0 AND blocking_memos = 0
          AND years_without_periods = 0 AS ready
FROM counted
