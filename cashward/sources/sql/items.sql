-- Receivables and payables in one table.
SELECT book_id, 'AR' AS side, aropen_id AS item_id, aropen_cust_id AS party_id,
       aropen_doctype AS doc_type, aropen_docnumber AS doc_number, aropen_docdate AS doc_date,
       aropen_distdate AS dist_date, aropen_amount AS amount, aropen_paid AS paid,
       aropen_open AS is_open, aropen_notes AS notes
FROM aropen
UNION ALL
SELECT book_id, 'AP', apopen_id, apopen_vend_id, apopen_doctype, apopen_docnumber, apopen_docdate,
       apopen_distdate, apopen_amount, apopen_paid, apopen_open, apopen_notes
FROM apopen
