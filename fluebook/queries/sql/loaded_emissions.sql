-- The raw emissions after a load.
SELECT installation_id, year, activity_type, verified_tonnes, reporting_date, _loaded_at,
       _source_file
FROM ${standing_feed_rows}
WHERE feed = 'emissions'
