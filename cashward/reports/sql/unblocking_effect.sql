-- uses: unapplied_receipt_memos, valued_items, valued_settlements, applications
WITH effects AS (
    SELECT book_id, year_id, item_id, -value AS unapplied, 0 AS applied
    FROM valued_items SEMI JOIN unapplied_receipt_memos USING (book_id, item_id)
    WHERE side = 'AR'
    UNION ALL
    SELECT s.book_id, year_id, NULL, 0, s.target_paid
    FROM valued_settlements s
    JOIN applications a USING (book_id, side, application_id)
    JOIN unapplied_receipt_memos m ON m.book_id = s.book_id AND m.item_id = a.source_item_id
    WHERE side = 'AR' AND s.source_doc_type = 'C' AND value IS NULL AND s.target_paid <> 0
)
SELECT book_id, year_id, count(item_id) AS memo_count,
       coalesce(sum(unapplied), 0) AS unapplied_cash, sum(applied) AS applied_later,
       applied_later - unapplied_cash AS income_change
FROM effects
GROUP BY book_id, year_id
