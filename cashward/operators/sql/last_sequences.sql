-- Each book's highest posted sequence, 0 if it has no lines.
-- uses: books
SELECT book_id, coalesce(max(gltrans_sequence), 0) AS last_sequence
FROM books LEFT JOIN gltrans USING (book_id)
GROUP BY book_id
