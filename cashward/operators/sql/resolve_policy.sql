-- uses: books, years
WITH stored AS (
    SELECT book_id,
           max(metric_flag) FILTER (metric_name = 'isCashAccEnabled') AS enabled,
           max(metric_number) FILTER (metric_name = 'cashAccFirstYearPeriodId') AS first_id,
           max(metric_number) FILTER (metric_name = 'arCashAdjAccntId') AS ar,
           max(metric_number) FILTER (metric_name = 'revCashAdjAccntId') AS revenue,
           max(metric_number) FILTER (metric_name = 'apCashAdjAccntId') AS ap,
           max(metric_number) FILTER (metric_name = 'expCashAdjAccntId') AS expense
    FROM metric GROUP BY book_id
), running AS (
    SELECT book_id, count(*) AS candidates, min(year_id) AS year_id
    FROM years
    WHERE NOT is_closed AND DATE '2025-06-30' BETWEEN start_date AND end_date
    GROUP BY book_id
)
SELECT book_id, coalesce(enabled, true) AS enabled,
       coalesce(first_id, CASE candidates WHEN 1 THEN year_id END) AS first_year_id,
       coalesce(ar, -1) AS ar_account_id, coalesce(revenue, -1) AS revenue_account_id,
       coalesce(ap, -1) AS ap_account_id, coalesce(expense, -1) AS expense_account_id,
       first_id IS NULL AND coalesce(candidates, 0) > 1 AS ambiguous
FROM books LEFT JOIN stored USING (book_id) LEFT JOIN running USING (book_id)
