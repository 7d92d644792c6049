-- The settlements of each cash year, with what they add to its settled amount.
-- uses: prior_year_applications
SELECT *, side || '_SETTLED' AS component,
       CASE WHEN source_doc_type = 'K'
              OR source_doc_type = 'R' AND side = 'AR'
              OR source_doc_type = 'C' AND source_item_id > 0 THEN target_paid END AS value
FROM prior_year_applications
