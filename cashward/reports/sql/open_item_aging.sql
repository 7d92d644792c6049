-- uses: weighted_items
SELECT book_id, side, party_id, count(*) AS item_count,
       sum(if(age <= 30, due, 0)) AS up_to_30,
       sum(if(age > 30 AND age <= 60, due, 0)) AS days_31_60,
       sum(if(age > 60 AND age <= 90, due, 0)) AS days_61_90,
       sum(if(age > 90, due, 0)) AS over_90,
       sum(if(age IS NULL, due, 0)) AS undated,
       sum(due) AS total
FROM (SELECT *, weight * balance AS due, DATE '2025-06-30' - doc_date AS age FROM weighted_items)
WHERE is_open AND due <> 0
GROUP BY book_id, side, party_id
