WITH neighbours AS (
    SELECT book_id, gltrans_sequence AS low,
           lead(gltrans_sequence) OVER (PARTITION BY book_id ORDER BY gltrans_sequence) AS high
    FROM gltrans
)
SELECT book_id, low + 1 AS first_missing, high - 1 AS last_missing, high - low - 1 AS missing_count,
       (SELECT count(DISTINCT glseries_sequence) FROM glseries
        WHERE book_id = n.book_id AND glseries_sequence > low AND glseries_sequence < high)
           AS staged_count
FROM neighbours n
WHERE high > low + 1
