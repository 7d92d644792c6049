-- The eight lines that each year's entry could have, with the direction of their amount.
-- uses: years
WITH layout (line_no, component, account, direction, label) AS (
    VALUES (1, 'AR_OPEN', 'ar', 1, 'AR'), (2, 'AR_OPEN', 'rev', -1, 'Rev.'),
           (3, 'AR_SETTLED', 'ar', -1, 'AR'), (4, 'AR_SETTLED', 'rev', 1, 'Rev.'),
           (5, 'AP_OPEN', 'ap', -1, 'AP'), (6, 'AP_OPEN', 'exp', 1, 'Exp.'),
           (7, 'AP_SETTLED', 'ap', 1, 'AP'), (8, 'AP_SETTLED', 'exp', -1, 'Exp.')
)
SELECT y.book_id, year_id, layout.line_no, component, metric_number AS account_id, direction,
       end_date AS dist_date,
       format('Year Ending {} {} Cash Accounting Adjustment; {}', end_date, label,
              CASE WHEN component LIKE '%OPEN' THEN left(component, 2) || ' reversal'
                   ELSE 'Open Last Year/Closed This Year' END) AS notes
FROM (SELECT *, unnest(range(1, 9)) AS line_no FROM years) y
JOIN layout USING (line_no)
LEFT JOIN metric m ON m.book_id = y.book_id AND metric_name = account || 'CashAdjAccntId'
