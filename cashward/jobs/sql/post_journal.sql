WITH series AS (
    SELECT book_id, glseries_sequence AS sequence, count(*) AS line_count,
           count(glseries_amount) AS amounts, count(nullif(glseries_accnt_id, -1)) AS accounts,
           coalesce(sum(glseries_amount), 0) AS imbalance,
           coalesce(sum(glseries_amount) FILTER (glseries_amount > 0), 0) AS credit_total
    FROM (SELECT DISTINCT * FROM glseries)
    GROUP BY ALL
)
SELECT book_id, sequence,
       CASE WHEN EXISTS (FROM gltrans g WHERE g.book_id = s.book_id AND gltrans_sequence = sequence)
                THEN 'ALREADY_POSTED'
            WHEN accounts < line_count THEN 'BAD_ACCOUNT'
            WHEN amounts < line_count OR imbalance <> 0 THEN 'UNBALANCED'
            ELSE 'POSTED' END AS status,
       line_count, imbalance, credit_total
FROM series s
