-- All the delays, in order, whose quantiles approx_days_to_settle estimates.
-- uses: dated_applications, items
SELECT a.book_id, a.side, list_sort(list(applied_date - t.dist_date)) AS delays
FROM dated_applications a
JOIN items t ON t.book_id = a.book_id AND t.side = a.side AND t.item_id = target_item_id
WHERE source_doc_type = 'K' AND NOT is_reversed AND target_paid > 0
  AND applied_date IS NOT NULL AND t.dist_date IS NOT NULL
GROUP BY ALL
