-- The series of every country, installation, and sector within a country.
SELECT 'country' AS level, [country_code] AS labels, year, tonnes FROM ${country_totals}
UNION ALL SELECT 'installation', [installation_id], year, tonnes FROM ${installation_totals}
UNION ALL SELECT 'sector', [sector, country_code], year, total_emissions_tonnes FROM ${sector_trends}
