-- uses: books
WITH checks AS (
    SELECT book_id,
           unnest(['EnableCustomerDeposits', 'UseJournals', 'MultiCompanyFinancialConsolidation'])
               AS check_name
    FROM books
)
SELECT c.book_id, check_name, metric_value AS value,
       coalesce(CASE check_name
           WHEN 'EnableCustomerDeposits' THEN left(metric_value, 1) IN ('t', 'T')
           WHEN 'UseJournals' THEN left(metric_value, 1) IN ('f', 'F')
           ELSE regexp_full_match(metric_value, '[[:space:]]*[+-]?0+[[:space:]]*')
       END, false) AS passed
FROM checks c LEFT JOIN metric m ON m.book_id = c.book_id AND metric_name = check_name
