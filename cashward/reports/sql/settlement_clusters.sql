-- uses: applications, items
WITH RECURSIVE links AS (
    SELECT a.book_id, a.side, unnest([s.item_id, t.item_id]) AS item_id,
           unnest([t.item_id, s.item_id]) AS other_id
    FROM applications a
    JOIN items s ON s.book_id = a.book_id AND s.side = a.side AND s.item_id = source_item_id
    JOIN items t ON t.book_id = a.book_id AND t.side = a.side AND t.item_id = target_item_id
    WHERE NOT is_reversed AND s.item_id <> t.item_id
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.book_id, r.side, r.item_id, l.other_id
    FROM reached r
    JOIN links l ON l.book_id = r.book_id AND l.side = r.side AND l.item_id = r.other_id
)
SELECT r.book_id, r.side, r.item_id, min(other_id) AS cluster_id, count(*) AS cluster_size,
       min(dist_date) AS first_date, max(dist_date) AS last_date
FROM reached r JOIN items i ON i.book_id = r.book_id AND i.side = r.side AND i.item_id = other_id
GROUP BY ALL
