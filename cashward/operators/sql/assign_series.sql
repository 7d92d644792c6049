-- uses: eligible_years, last_sequences
SELECT book_id, year_id,
       last_sequence + row_number() OVER (PARTITION BY book_id ORDER BY year_id) AS sequence
FROM eligible_years JOIN last_sequences USING (book_id)
