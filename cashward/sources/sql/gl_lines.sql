-- Ledger lines with their account's type and role, and whether they belong to an adjustment.
SELECT book_id, gltrans_id AS line_id, gltrans_sequence AS sequence, gltrans_source AS source,
       gltrans_docnumber AS doc_number, gltrans_accnt_id AS account_id, gltrans_amount AS amount,
       gltrans_date AS dist_date, gltrans_notes AS notes, gltrans_created AS created_at,
       accnt_id IS NOT NULL AS is_known_account, accnt_type AS account_type,
       accnt_role AS account_role,
       coalesce(regexp_matches(gltrans_docnumber, '^[cC][sS][hH][aA][cC][cC]-'), false)
           AS is_adjustment
FROM gltrans LEFT JOIN accnt ON accnt_id = gltrans_accnt_id
