-- uses: valued_settlements, eligible_years, years
WITH placed AS (
    SELECT s.*, o.year_id AS origin_year_id, target_dist_date < first_start AS before_first_year
    FROM valued_settlements s
    JOIN eligible_years USING (book_id, year_id)
    LEFT JOIN years o
        ON o.book_id = s.book_id AND target_dist_date BETWEEN o.start_date AND o.end_date
    WHERE value <> 0
    QUALIFY row_number() OVER (
        PARTITION BY s.book_id, s.year_id, side, application_id
        ORDER BY o.start_date DESC, o.year_id DESC
    ) = 1
)
SELECT book_id, year_id, component, origin_year_id, before_first_year,
       count(*) AS application_count, sum(value) AS amount
FROM placed
GROUP BY ALL
