-- uses: reverse_adjustment_outcomes, years, taken_sequences, gl_lines
SELECT o.book_id, year_id, line_id AS reversed_line_id,
       last_sequence + dense_rank() OVER (PARTITION BY o.book_id ORDER BY year_id) AS sequence,
       o.doc_number, account_id, -amount::DECIMAL(38, 2) AS amount, end_date AS dist_date,
       'Reversing Cash Accounting Entries: ' || o.doc_number AS notes
FROM reverse_adjustment_outcomes o
JOIN years USING (book_id, year_id)
JOIN taken_sequences USING (book_id)
JOIN gl_lines g ON g.book_id = o.book_id AND g.sequence = reversed_sequence
