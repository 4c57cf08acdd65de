-- The raw allowances after a load.
SELECT installation_id, year, allocated_tonnes, surrendered_tonnes, _loaded_at, _source_file
FROM ${standing_feed_rows}
WHERE feed = 'allowances'
