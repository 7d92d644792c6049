-- uses: journal_lines, cash_adjustment_outcomes, component_notes
SELECT book_id, year_id, line_no, doc_number, account_id, amount, notes || details AS notes
FROM journal_lines
JOIN cash_adjustment_outcomes USING (book_id, year_id)
JOIN component_notes USING (book_id, year_id, component)
WHERE status = 'CREATED'
