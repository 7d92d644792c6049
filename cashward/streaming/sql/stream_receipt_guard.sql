-- uses: items
SELECT DISTINCT i.book_id, item_id, cashrcpt_id AS receipt_id, party_id, dist_date, amount
FROM items i
JOIN cashrcpt r ON r.book_id = i.book_id AND cashrcpt_cust_id = party_id
    AND cashrcpt_distdate = dist_date AND cashrcpt_amount = amount
    AND notes = 'Unapplied from ' || cashrcpt_fundstype || '-' || cashrcpt_docnumber
WHERE side = 'AR' AND doc_type = 'C' AND is_open AND NOT cashrcpt_void
