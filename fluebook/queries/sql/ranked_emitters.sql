-- Every registered installation's rank in each year.
SELECT installation_id, installation_name, country_code, sector, year,
       tonnes AS total_emissions_tonnes,
       row_number() OVER (PARTITION BY year ORDER BY tonnes DESC, installation_id) AS rank_in_year
FROM ${registered_totals}
