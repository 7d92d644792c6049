-- The line of audit text for every open item and settlement: empty if it is not listed, and
-- null if it is listed but lacks a field. Money is formatted from whole cents to stay exact.
-- uses: valued_items, valued_settlements, applications, items
WITH parts AS (
    SELECT book_id, year_id, component, item_id AS record_id, value <> 0 AS is_listed,
           doc_type || '-' || doc_number || ' / ' || doc_date AS head, value AS amount, '' AS tail
    FROM valued_items
    UNION ALL
    SELECT s.book_id, year_id, component, s.application_id,
           s.target_paid <> 0 AND (value IS NOT NULL OR s.source_doc_type = 'R'),
           s.source_doc_type || '-' || source_doc_number || ' / ' || CASE s.source_doc_type
               WHEN 'C' THEN source_doc_date ELSE coalesce(source_doc_date, post_date) END,
           s.target_paid,
           ' applied to ' || target_doc_type || '-' || target_doc_number || ' / ' || t.doc_date
               || ' on ' || post_date
    FROM valued_settlements s
    JOIN applications USING (book_id, side, application_id, target_item_id)
    JOIN items t ON t.book_id = s.book_id AND t.side = s.side AND t.item_id = s.target_item_id
)
SELECT book_id, year_id, component, record_id,
       CASE WHEN is_listed
            THEN head || ' / ' || if(amount < 0, '-', '')
                || format('{:,}.{:02d}', cents // 100, cents % 100) || tail || chr(10)
            ELSE '' END AS line
FROM (SELECT *, (abs(amount) * 100)::BIGINT AS cents FROM parts)
