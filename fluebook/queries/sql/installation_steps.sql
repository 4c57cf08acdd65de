-- Each country-year's installations with their tonnes then and in the country's previous year.
SELECT c.country_code, c.year, c.previous_year, c.tonnes - c.previous_tonnes AS country_change,
       installation_id,
       max(t.tonnes) FILTER (t.year = c.previous_year) AS earlier,
       max(t.tonnes) FILTER (t.year = c.year) AS later
FROM ${country_totals} AS c
JOIN ${registered_totals} AS t
  ON t.country_code = c.country_code AND t.year IN (c.year, c.previous_year)
WHERE c.previous_year IS NOT NULL
GROUP BY ALL
