-- uses: adjustment_audit_trail
SELECT book_id,
       CASE grouping(year_id, component, doc_type)
           WHEN 0 THEN 'DOC_TYPE' WHEN 1 THEN 'COMPONENT' WHEN 3 THEN 'YEAR' ELSE 'BOOK'
       END AS level,
       year_id, component, doc_type, count(*) AS record_count, sum(effect) AS income_effect
FROM (SELECT *, if(component IN ('AR_OPEN', 'AP_SETTLED'), -amount, amount) AS effect
      FROM adjustment_audit_trail)
GROUP BY book_id, ROLLUP (year_id, component, doc_type)
