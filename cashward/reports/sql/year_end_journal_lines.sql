-- uses: year_end_open_balances, component_amounts, entry_layout
WITH amounts AS (
    SELECT book_id, year_id, side || '_OPEN' AS component, year_end_amount AS amount
    FROM year_end_open_balances
    UNION ALL
    SELECT * FROM component_amounts WHERE component LIKE '%SETTLED'
)
SELECT book_id, year_id, line_no, component, account_id, direction * amount AS amount, dist_date,
       notes
FROM amounts JOIN entry_layout USING (book_id, year_id, component)
WHERE amount <> 0
