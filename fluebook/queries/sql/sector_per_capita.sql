-- The sector mart per head of each country.
SELECT sector, country_code, year, total_emissions_tonnes, population,
       total_emissions_tonnes / nullif(population, 0) AS total_emissions_tonnes_per_capita
FROM ${sector_trends} AS s
LEFT JOIN country_codes USING (country_code)
