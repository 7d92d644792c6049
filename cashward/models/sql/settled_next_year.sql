-- The amounts that forecast_next_year_settlement reports beside its forecasts.
-- uses: invoice_payments
WITH invoices AS (
    SELECT book_id, side,
           amount - coalesce(sum(target_paid) FILTER (applied_date <= DATE '2024-06-30'), 0)
               AS remainder,
           sum(target_paid) FILTER (applied_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30')
               AS settled
    FROM invoice_payments
    WHERE dist_date <= DATE '2024-06-30'
    GROUP BY book_id, side, item_id, amount
)
SELECT book_id, side, sum(remainder) AS outstanding, coalesce(sum(settled), 0) AS actual
FROM invoices
WHERE remainder > 0
GROUP BY book_id, side
