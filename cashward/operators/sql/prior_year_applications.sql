-- uses: dated_applications, items, eligible_years
SELECT a.book_id, y.year_id, a.side, a.application_id, a.applied_date, a.source_doc_type,
       a.target_paid, a.target_item_id, t.dist_date AS target_dist_date,
       s.item_id AS source_item_id, s.doc_date AS source_doc_date
FROM dated_applications a
JOIN eligible_years y
    ON y.book_id = a.book_id AND a.applied_date BETWEEN y.start_date AND y.end_date
JOIN items t ON t.book_id = a.book_id AND t.side = a.side AND t.item_id = a.target_item_id
LEFT JOIN items s ON s.book_id = a.book_id AND s.side = a.side AND s.item_id = a.source_item_id
    AND s.dist_date BETWEEN y.start_date AND y.end_date
WHERE NOT a.is_reversed AND t.dist_date < y.start_date
