-- uses: component_notes, note_lines
SELECT book_id, year_id, component, coalesce(strlen(details), 0) AS note_bytes, line_count,
       page_count, note_bytes > 2100000000 AS is_oversized
FROM component_notes
JOIN (SELECT book_id, year_id, component,
             count(DISTINCT record_id >> 12) FILTER (line <> '') AS page_count
      FROM note_lines GROUP BY ALL) USING (book_id, year_id, component)
