-- The whole audit text of every component.
-- uses: note_lines
SELECT book_id, year_id, component,
       repeat(chr(10), 2) || 'Document Details:' || chr(10) || repeat('-', 45) || chr(10)
           || string_agg(line, '' ORDER BY record_id) AS details,
       count(*) FILTER (line <> '') AS line_count
FROM note_lines
GROUP BY book_id, year_id, component
