-- uses: side_amounts, weighted_items, dated_applications
WITH booked AS (
    SELECT * FROM side_amounts JOIN weighted_items USING (book_id, side)
    WHERE dist_date BETWEEN start_date AND end_date AND amount IS NOT NULL
), uses AS (
    SELECT book_id, side, applied_date, target_paid,
           unnest([target_item_id, source_item_id]) AS item_id, unnest([1, -1]) AS weight
    FROM dated_applications WHERE NOT is_reversed
), balances AS (
    SELECT book_id, year_id, side,
           weight * (amount - coalesce(sum(target_paid) FILTER (applied_date <= end_date), 0))
               AS unpaid
    FROM booked LEFT JOIN uses USING (book_id, side, item_id, weight)
    GROUP BY book_id, year_id, side, item_id, weight, amount
)
SELECT book_id, year_id, side, coalesce(sum(unpaid), 0) AS year_end_amount,
       open_amount AS snapshot_amount, year_end_amount - open_amount AS difference
FROM side_amounts LEFT JOIN balances USING (book_id, year_id, side)
GROUP BY book_id, year_id, side, open_amount
