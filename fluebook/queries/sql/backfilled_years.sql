-- Each year of the stored emissions after 2019 was reloaded from the feed.
SELECT year, count(*) AS row_count, sum(verified_tonnes) AS total_tonnes,
       max(_loaded_at) AS newest_loaded_at
FROM (SELECT * FROM emissions WHERE year <> 2019
      UNION ALL BY NAME
      SELECT * FROM ${loaded_emissions} WHERE year = 2019)
GROUP BY year
