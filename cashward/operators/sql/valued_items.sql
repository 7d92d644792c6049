-- The open items of each cash year, with what they add to its open amount.
-- uses: weighted_items, eligible_years
SELECT i.*, year_id, side || '_OPEN' AS component, weight * balance AS value
FROM weighted_items i JOIN eligible_years USING (book_id)
WHERE is_open AND dist_date BETWEEN start_date AND end_date
