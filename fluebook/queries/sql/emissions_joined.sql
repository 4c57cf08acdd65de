-- The emission rows of registered installations, with installation and country.
SELECT emission_id, installation_id, name AS installation_name, sector, country_code, country_name,
       population, year, activity_type, verified_tonnes
FROM ${stg_emissions} AS e
JOIN installations USING (installation_id)
LEFT JOIN country_codes USING (country_code)
