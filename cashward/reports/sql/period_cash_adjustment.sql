-- uses: eligible_years, weighted_items, dated_applications, items
WITH periods AS (
    SELECT p.*, year_id
    FROM acctperiod p
    JOIN eligible_years y ON y.book_id = p.book_id AND year_id = period_yearperiod_id
    WHERE period_start IS NOT NULL AND period_end IS NOT NULL
), amounts AS (
    SELECT book_id, period_id, side || '_OPEN' AS component, weight * balance AS amount
    FROM periods JOIN weighted_items USING (book_id)
    WHERE is_open AND dist_date BETWEEN period_start AND period_end
    UNION ALL
    SELECT a.book_id, period_id, a.side || '_SETTLED', target_paid
    FROM dated_applications a
    JOIN periods p ON p.book_id = a.book_id AND applied_date BETWEEN period_start AND period_end
    JOIN items t ON t.book_id = a.book_id AND t.side = a.side AND t.item_id = target_item_id
    LEFT JOIN items s ON s.book_id = a.book_id AND s.side = a.side AND s.item_id = source_item_id
    WHERE NOT is_reversed AND t.dist_date < period_start
      AND (source_doc_type = 'K'
           OR source_doc_type = 'R' AND a.side = 'AR'
           OR source_doc_type = 'C' AND s.item_id > 0
              AND s.dist_date BETWEEN period_start AND period_end)
)
SELECT book_id, period_id, year_id,
       coalesce(sum(amount) FILTER (component = 'AR_OPEN'), 0) AS ar_open,
       coalesce(sum(amount) FILTER (component = 'AR_SETTLED'), 0) AS ar_settled,
       coalesce(sum(amount) FILTER (component = 'AP_OPEN'), 0) AS ap_open,
       coalesce(sum(amount) FILTER (component = 'AP_SETTLED'), 0) AS ap_settled,
       ar_settled - ar_open + ap_open - ap_settled AS income_effect
FROM periods LEFT JOIN amounts USING (book_id, period_id)
GROUP BY book_id, period_id, year_id
