-- The standing reports with the line and file that they came from.
SELECT installation_id, year, activity_type, verified_tonnes, reporting_date, line_no, _source_file
FROM ${standing_feed_rows}
WHERE feed = 'emissions'
