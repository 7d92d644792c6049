-- uses: adjustment_audit_trail
WITH parties AS (
    SELECT book_id, year_id, component, party_id, sum(amount) AS amount, count(*) AS record_count,
           sum(sum(amount)) OVER (PARTITION BY book_id, year_id, component) AS component_amount
    FROM adjustment_audit_trail
    GROUP BY book_id, year_id, component, party_id
)
SELECT book_id, year_id, component,
       (row_number() OVER (
           PARTITION BY book_id, year_id, component ORDER BY abs(amount) DESC, party_id
       ))::INT AS position,
       party_id, amount, record_count, component_amount
FROM parties
WHERE party_id IS NOT NULL AND amount <> 0
QUALIFY position <= 5
