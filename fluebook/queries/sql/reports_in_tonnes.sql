-- Delivered amounts times the factor of their unit.
SELECT line_no, f.installation_id, f.year, f.activity_type,
       r.verified_tonnes * CASE unit WHEN 'kt' THEN 1e3 WHEN 'Mt' THEN 1e6 ELSE 1 END
           AS verified_tonnes
FROM emission_feed AS f
JOIN ${typed_feed_rows} AS r USING (line_no)
WHERE feed = 'emissions'
