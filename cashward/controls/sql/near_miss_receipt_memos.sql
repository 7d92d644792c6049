-- uses: items, unapplied_receipt_memos
WITH receipts AS (
    SELECT DISTINCT *, 'Unapplied from ' || cashrcpt_fundstype || '-' || cashrcpt_docnumber AS notes
    FROM cashrcpt WHERE cashrcpt_void IS NOT TRUE
), memos AS (
    SELECT * FROM items ANTI JOIN unapplied_receipt_memos USING (book_id, item_id)
    WHERE side = 'AR' AND doc_type = 'C' AND is_open
), spellings AS (
    SELECT notes, translate(trim(notes, ' ' || chr(9) || chr(13) || chr(10)),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT notes FROM receipts UNION SELECT notes FROM memos)
)
SELECT book_id, item_id, cashrcpt_id AS receipt_id, m.notes = r.notes AS same_text,
       coalesce(party_id = cashrcpt_cust_id, false) AS same_customer,
       coalesce(dist_date = cashrcpt_distdate, false) AS same_date,
       coalesce(amount = cashrcpt_amount, false) AS same_amount,
       cashrcpt_void IS NULL AS void_unknown
FROM (SELECT * FROM memos JOIN spellings USING (notes)) m
JOIN (SELECT * FROM receipts JOIN spellings USING (notes)) r USING (book_id, loose)
