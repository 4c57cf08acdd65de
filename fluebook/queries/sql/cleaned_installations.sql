-- The last row per installation, typed and repaired but not validated.
SELECT line_no, installation_id, if(r.name IS NULL, NULL, n.name) AS name, country_code, sector,
       latitude, longitude
FROM ${typed_feed_rows} AS r
JOIN ${repaired_names} AS n USING (line_no)
WHERE feed = 'installations'
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY line_no DESC) = 1
