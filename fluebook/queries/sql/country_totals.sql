-- Tonnes per country and year, beside those of the country's previous row.
SELECT country_code, year, sum(verified_tonnes) AS tonnes,
       count(DISTINCT installation_id) AS installation_count,
       lag(year) OVER years AS previous_year,
       lag(sum(verified_tonnes)) OVER years AS previous_tonnes
FROM emissions
JOIN installations USING (installation_id)
GROUP BY country_code, year
WINDOW years AS (PARTITION BY country_code ORDER BY year)
