-- Tonnes per sector and year in four countries.
SELECT sector, year, sum(tonnes) AS total_emissions_tonnes
FROM ${registered_totals}
WHERE year BETWEEN 2013 AND 2023 AND country_code IN ('DE', 'FR', 'IE', 'PL')
GROUP BY ALL
