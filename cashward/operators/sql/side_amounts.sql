-- Both sides of every cash year, with their open and settled amount.
-- uses: eligible_years, component_amounts
SELECT y.*, coalesce(o.amount, 0) AS open_amount, coalesce(s.amount, 0) AS settled_amount
FROM (SELECT *, unnest(['AR', 'AP']) AS side FROM eligible_years) y
LEFT JOIN component_amounts o
    ON o.book_id = y.book_id AND o.year_id = y.year_id AND o.component = side || '_OPEN'
LEFT JOIN component_amounts s
    ON s.book_id = y.book_id AND s.year_id = y.year_id AND s.component = side || '_SETTLED'
