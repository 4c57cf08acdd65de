-- A file is accepted if it has no failure, and a feed if all its files are.
SELECT feed AS table_name, source_file,
       count(DISTINCT line_no) AS row_count,
       count(DISTINCT line_no) FILTER (check_name IS NOT NULL) AS failed_rows,
       count(check_name) AS failures,
       count(check_name) = 0 AS file_accepted,
       sum(count(check_name)) OVER (PARTITION BY feed) = 0 AS table_accepted
FROM ${typed_feed_rows} AS r
LEFT JOIN ${feed_failures} AS f USING (feed, line_no)
WHERE feed <> 'replay'
GROUP BY feed, source_file
