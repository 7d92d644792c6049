-- Each book's highest posted or staged sequence, 0 if it has no lines.
-- uses: books
SELECT book_id, coalesce(max(sequence), 0) AS last_sequence
FROM books
LEFT JOIN (SELECT book_id, gltrans_sequence AS sequence FROM gltrans
           UNION ALL SELECT book_id, glseries_sequence FROM glseries) USING (book_id)
GROUP BY book_id
