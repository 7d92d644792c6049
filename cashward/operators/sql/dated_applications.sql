-- Applications with the date on which they count.
-- uses: applications
SELECT *, CASE side WHEN 'AR' THEN dist_date ELSE post_date END AS applied_date
FROM applications
