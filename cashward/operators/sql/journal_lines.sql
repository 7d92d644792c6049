-- uses: component_amounts, entry_layout
SELECT book_id, year_id, line_no, component, account_id, direction * amount AS amount, dist_date,
       notes
FROM component_amounts JOIN entry_layout USING (book_id, year_id, component)
WHERE amount <> 0
