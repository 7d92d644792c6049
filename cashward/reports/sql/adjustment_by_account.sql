-- uses: adjustment_audit_trail, gl_lines
WITH charged AS (
    SELECT t.*, coalesce(account_id, -1) AS account_id
    FROM adjustment_audit_trail t
    LEFT JOIN gl_lines g ON g.book_id = t.book_id AND g.doc_number = t.doc_number
        AND g.dist_date = t.dist_date AND g.amount IS NOT NULL
        AND source = if(component LIKE 'AR%', 'A/R', 'A/P')
        AND account_type = if(component LIKE 'AR%', 'R', 'E')
    QUALIFY row_number() OVER (
        PARTITION BY t.book_id, year_id, component, record_id ORDER BY abs(g.amount) DESC, line_id
    ) = 1
)
SELECT book_id, year_id, left(component, 2) AS side, account_id, count(*) AS record_count,
       sum(if(component LIKE '%OPEN', amount, 0)) AS removed,
       sum(if(component LIKE '%SETTLED', amount, 0)) AS added
FROM charged
GROUP BY ALL
