-- The applications of both sides in one table.
SELECT book_id, 'AR' AS side, arapply_id AS application_id,
       arapply_source_aropen_id AS source_item_id, arapply_source_doctype AS source_doc_type,
       arapply_source_docnumber AS source_doc_number, arapply_target_aropen_id AS target_item_id,
       arapply_target_doctype AS target_doc_type, arapply_target_docnumber AS target_doc_number,
       arapply_target_paid AS target_paid, arapply_distdate AS dist_date,
       arapply_postdate AS post_date, arapply_reversed AS is_reversed
FROM arapply
UNION ALL
SELECT book_id, 'AP', apapply_id, apapply_source_apopen_id, apapply_source_doctype,
       apapply_source_docnumber, apapply_target_apopen_id, apapply_target_doctype,
       apapply_target_docnumber, apapply_target_paid, NULL, apapply_postdate, apapply_reversed
FROM apapply
