-- uses: active_adjustment, gl_lines, journal_lines
WITH lines AS (
    SELECT book_id, year_id, account_id, a.doc_number, amount AS posted, 0 AS due
    FROM active_adjustment a JOIN gl_lines USING (book_id, sequence)
    UNION ALL
    SELECT book_id, year_id, account_id, doc_number, 0, amount
    FROM active_adjustment JOIN journal_lines USING (book_id, year_id)
)
SELECT book_id, year_id, coalesce(account_id, -1) AS account_id, doc_number,
       coalesce(sum(posted), 0) AS posted_amount, sum(due) AS current_amount,
       current_amount - posted_amount AS difference
FROM lines
GROUP BY 1, 2, 3, 4
