-- The outcomes that predict_slow_payment reports beside its predictions.
-- uses: invoice_payments
SELECT book_id, side, item_id,
       CASE WHEN dist_date <= DATE '2025-04-01'
            THEN coalesce(sum(target_paid) FILTER (applied_date <= dist_date + 90), 0) < amount
       END AS is_slow
FROM invoice_payments
WHERE dist_date > DATE '2024-06-30'
GROUP BY book_id, side, item_id, dist_date, amount
