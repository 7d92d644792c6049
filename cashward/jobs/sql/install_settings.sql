-- uses: resolve_policy, audit_books
WITH wanted AS (
    SELECT book_id, enabled,
           ambiguous OR book_id IN (SELECT book_id FROM audit_books WHERE NOT passed) AS refused,
           unnest(['isCashAccEnabled', 'cashAccFirstYearPeriodId', 'arCashAdjAccntId',
                   'revCashAdjAccntId', 'apCashAdjAccntId', 'expCashAdjAccntId']) AS name,
           unnest([NULL, first_year_id, ar_account_id, revenue_account_id, ap_account_id,
                   expense_account_id]) AS resolved
    FROM resolve_policy
)
SELECT w.book_id, name,
       CASE WHEN refused THEN 'REFUSED'
            WHEN metric_name IS NULL THEN 'INSERTED'
            WHEN if(name = 'isCashAccEnabled', metric_flag IS NULL, metric_number IS NULL)
                THEN 'FILLED'
            ELSE 'KEPT' END AS action,
       CASE WHEN name = 'isCashAccEnabled' THEN if(refused, metric_flag, enabled) END AS flag,
       CASE WHEN name <> 'isCashAccEnabled' THEN if(refused, metric_number, resolved) END AS number
FROM wanted w LEFT JOIN metric m ON m.book_id = w.book_id AND metric_name = name
