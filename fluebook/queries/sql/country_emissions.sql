-- The country mart.
SELECT country_code, country_name, population, year, tonnes AS total_emissions_tonnes,
       installation_count, tonnes / nullif(population, 0) AS emissions_per_capita,
       (tonnes - previous_tonnes) * 100 / nullif(previous_tonnes, 0) AS yoy_pct_change
FROM ${country_totals} AS t
LEFT JOIN country_codes USING (country_code)
