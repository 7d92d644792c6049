-- uses: side_amounts, weighted_items, dated_applications
WITH flows AS (
    SELECT *,
           (SELECT coalesce(sum(weight * amount::DECIMAL(38, 2)), 0) FROM weighted_items
            WHERE book_id = y.book_id AND side = y.side
              AND dist_date BETWEEN start_date AND end_date) AS billed,
           (SELECT coalesce(sum(target_paid), 0) FROM dated_applications
            WHERE book_id = y.book_id AND side = y.side AND NOT is_reversed
              AND applied_date BETWEEN start_date AND end_date
              AND side || source_doc_type IN ('ARK', 'ARR', 'APK')) AS cash_applied
    FROM side_amounts y
)
SELECT book_id, year_id, side, billed, billed - open_amount + settled_amount AS adjusted,
       cash_applied, adjusted - cash_applied AS difference
FROM flows
