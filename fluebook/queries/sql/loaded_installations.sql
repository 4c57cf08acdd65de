-- The raw installations after a load.
SELECT installation_id, n.name, country_code, sector, latitude, longitude, _loaded_at, _source_file
FROM ${standing_feed_rows} AS r
JOIN ${repaired_names} AS n USING (line_no)
WHERE feed = 'installations'
