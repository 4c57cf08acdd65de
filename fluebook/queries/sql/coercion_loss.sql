-- How many cells of each numeric feed column are missing, parse, or are lost.
SELECT table_name, column_name,
       count(line_no) - count(as_text) AS missing,
       count(as_number) AS parsed,
       count(as_text) - count(as_number) AS lost,
       min(as_number) AS min_value,
       max(as_number) AS max_value
FROM (VALUES ('installations', 'installation_feed', 'latitude'),
             ('installations', 'installation_feed', 'longitude'),
             ('emissions', 'emission_feed', 'year'),
             ('emissions', 'emission_feed', 'verified_tonnes'),
             ('allowances', 'allowance_feed', 'year'),
             ('allowances', 'allowance_feed', 'allocated_tonnes'),
             ('allowances', 'allowance_feed', 'surrendered_tonnes')
     ) AS wanted(feed, table_name, column_name)
LEFT JOIN ${judged_cells} AS c USING (feed, column_name)
GROUP BY table_name, column_name
