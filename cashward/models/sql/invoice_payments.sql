-- Every dated invoice or voucher with a positive amount, with each application in effect on it.
-- uses: items, dated_applications
SELECT i.book_id, i.side, item_id, i.dist_date, amount, applied_date, target_paid
FROM items i
LEFT JOIN dated_applications a
    ON a.book_id = i.book_id AND a.side = i.side AND target_item_id = item_id AND NOT is_reversed
WHERE i.side || doc_type IN ('ARI', 'APV') AND amount > 0 AND i.dist_date IS NOT NULL
