WITH receipts AS (
    SELECT book_id, cashrcpt_cust_id AS party_id, cashrcpt_distdate AS dist_date,
           cashrcpt_docnumber AS doc_number, sum(cashrcpt_amount) AS total
    FROM (SELECT DISTINCT * FROM cashrcpt)
    WHERE NOT cashrcpt_void AND cashrcpt_amount IS NOT NULL
    GROUP BY ALL
), payments AS (
    SELECT a.book_id, aropen_cust_id AS party_id, arapply_distdate AS dist_date,
           arapply_source_docnumber AS doc_number, sum(arapply_target_paid) AS total
    FROM arapply a JOIN aropen t ON t.book_id = a.book_id AND aropen_id = arapply_target_aropen_id
    WHERE arapply_source_doctype = 'K' AND NOT arapply_reversed AND arapply_target_paid IS NOT NULL
    GROUP BY ALL
)
SELECT book_id, party_id, dist_date, doc_number, coalesce(r.total, 0) AS received,
       coalesce(p.total, 0) AS applied,
       CASE WHEN p.total IS NULL THEN 'UNAPPLIED' WHEN r.total IS NULL THEN 'NO_RECEIPT'
            WHEN r.total > p.total THEN 'UNDER_APPLIED' ELSE 'OVER_APPLIED' END AS status
FROM receipts r FULL JOIN payments p USING (book_id, party_id, dist_date, doc_number)
WHERE r.total IS DISTINCT FROM p.total
  AND party_id IS NOT NULL AND dist_date IS NOT NULL AND doc_number IS NOT NULL
