-- uses: years, gl_lines
SELECT book_id, year_id, created_at::DATE AS entry_day, count(*) AS line_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credit_total,
       (created_at::DATE - end_date)::INT AS days_late
FROM years JOIN gl_lines USING (book_id)
WHERE NOT is_adjustment AND dist_date BETWEEN start_date AND end_date
  AND created_at::DATE > end_date
GROUP BY ALL
