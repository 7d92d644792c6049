-- uses: note_lines
SELECT book_id, year_id, component, record_id >> 12 AS page,
       string_agg(line, '' ORDER BY record_id) AS text, count(*) AS line_count
FROM note_lines
WHERE line <> ''
GROUP BY ALL
