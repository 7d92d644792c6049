-- uses: prior_year_applications
WITH explained AS (
    SELECT *,
           CASE WHEN source_doc_type = 'R' AND side = 'AP' THEN 'AP_DEPOSIT'
                WHEN source_doc_type = 'C' AND source_item_id IS NULL THEN 'MEMO_NOT_OF_YEAR'
                WHEN source_doc_type = 'C' AND source_item_id <= 0 THEN 'MEMO_ID_NOT_POSITIVE'
                WHEN source_doc_type IS NULL OR source_doc_type NOT IN ('K', 'C', 'R')
                    THEN 'UNKNOWN_TYPE' END AS reason
    FROM prior_year_applications
)
SELECT book_id, year_id, side, reason, count(*) AS application_count, sum(target_paid) AS amount
FROM explained
WHERE reason IS NOT NULL AND target_paid <> 0
GROUP BY ALL
