WITH pieces AS (
    SELECT book_id, gltrans_id AS line_id, unnest(string_split(gltrans_notes, chr(10))) AS piece,
           generate_subscripts(string_split(gltrans_notes, chr(10)), 1) AS place
    FROM gltrans
    WHERE starts_with(gltrans_docnumber, 'CSHACC-') AND contains(gltrans_notes, 'Document Details:')
), parsed AS (
    SELECT *, regexp_extract(piece,
        '^(.*?) / (\d{4}-\d\d-\d\d) / (-?\d{1,3}(?:,\d{3}){0,4}\.\d\d)( applied to (.*))?$',
        ['document', 'day', 'money', 'tail', 'rest']) AS found
    FROM pieces
)
SELECT book_id, line_id,
       (row_number() OVER (PARTITION BY book_id, line_id ORDER BY place))::INT AS position,
       found.document AS document, found.day AS doc_date,
       replace(found.money, ',', '')::DECIMAL(18, 2) AS amount,
       CASE WHEN found.tail <> '' THEN found.rest END AS applied_to
FROM parsed
WHERE found.day <> ''
