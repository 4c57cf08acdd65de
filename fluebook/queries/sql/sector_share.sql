-- One sector's share of each country's tonnes.
SELECT country_code, year, sum(tonnes) FILTER (sector = 'Builders'' Materials') AS sector_tonnes,
       sum(tonnes) AS country_tonnes, sector_tonnes * 100 / nullif(country_tonnes, 0) AS share_pct
FROM ${registered_totals}
WHERE year BETWEEN 2013 AND 2023
GROUP BY country_code, year
HAVING sector_tonnes IS NOT NULL
