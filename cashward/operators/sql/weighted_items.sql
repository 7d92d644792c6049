-- Items with weight 1 for a bill, -1 for a credit memo and null otherwise, and their balance.
-- uses: items
SELECT *,
       CASE WHEN doc_type = 'C' THEN -1
            WHEN doc_type = 'D' OR side || doc_type IN ('ARI', 'APV') THEN 1 END AS weight,
       amount::DECIMAL(38, 2) - paid AS balance
FROM items
