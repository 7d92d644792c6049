-- uses: journal_lines, cash_adjustment_outcomes, taken_sequences
SELECT book_id, year_id, line_no, component,
       last_sequence + dense_rank() OVER (PARTITION BY book_id ORDER BY year_id) AS sequence,
       doc_number, 'G/L' AS source, 'JE' AS doc_type, account_id, amount, dist_date
FROM journal_lines
JOIN cash_adjustment_outcomes USING (book_id, year_id)
JOIN taken_sequences USING (book_id)
WHERE status = 'CREATED'
