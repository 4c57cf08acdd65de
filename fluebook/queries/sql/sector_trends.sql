-- The sector mart.
SELECT sector, country_code, year, sum(verified_tonnes) AS total_emissions_tonnes,
       count(DISTINCT installation_id) AS installation_count
FROM emissions
JOIN installations USING (installation_id)
GROUP BY ALL
