-- uses: adjustment_audit_trail
WITH units AS (
    SELECT *, sum(cents) OVER (PARTITION BY book_id, year_id ORDER BY component, record_id)
               AS last_unit,
           sum(cents) OVER (PARTITION BY book_id, year_id) AS all_units
    FROM (SELECT *, (abs(amount) * 100)::HUGEINT AS cents FROM adjustment_audit_trail)
), draws AS (
    SELECT *, ((2 * unnest(range(1, 11)) - 1) * all_units + 19) // 20 AS unit FROM units
)
SELECT book_id, year_id, component, record_id, amount, count(*)::INT AS hits
FROM draws
WHERE unit > last_unit - cents AND unit <= last_unit
GROUP BY ALL
