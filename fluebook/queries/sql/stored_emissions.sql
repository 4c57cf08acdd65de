-- The stored emissions as they are.
SELECT installation_id, year, activity_type, verified_tonnes, reporting_date, _loaded_at,
       _source_file
FROM emissions
