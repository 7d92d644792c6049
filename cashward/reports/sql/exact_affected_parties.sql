-- The true counts that approx_affected_parties estimates.
-- uses: adjustment_audit_trail
SELECT book_id, side, year_id, count(*) AS record_count, count(DISTINCT party_id) AS party_count
FROM (SELECT *, left(component, 2) AS side FROM adjustment_audit_trail WHERE party_id IS NOT NULL)
GROUP BY book_id, side, ROLLUP (year_id)
