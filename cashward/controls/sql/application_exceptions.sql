-- uses: dated_applications, items
WITH listed AS (
    SELECT a.book_id, a.side, application_id,
           unnest([
               if(applied_date IS NULL OR target_paid IS NULL OR is_reversed IS NULL,
                  'NULL_FIELD', NULL),
               if(t.item_id IS NULL, 'MISSING_TARGET', NULL),
               if(source_doc_type IN ('K', 'C', 'R'), NULL, 'UNKNOWN_TYPE'),
               if(source_doc_type IN ('C', 'R') AND s.item_id IS NULL, 'MISSING_SOURCE', NULL),
               if(applied_date < t.dist_date, 'BEFORE_TARGET', NULL),
               if(t.item_id IS NOT NULL AND (t.doc_type IS DISTINCT FROM target_doc_type
                      OR t.doc_number IS DISTINCT FROM target_doc_number), 'STALE_COPY', NULL)
           ]) AS problem,
           target_paid
    FROM dated_applications a
    LEFT JOIN items t ON t.book_id = a.book_id AND t.side = a.side AND t.item_id = target_item_id
    LEFT JOIN items s ON s.book_id = a.book_id AND s.side = a.side AND s.item_id = source_item_id
    WHERE is_reversed IS NOT TRUE
)
SELECT * FROM listed WHERE problem IS NOT NULL
