-- The emission rows of registered installations, as an export holds them.
SELECT installation_id, year, activity_type, country_code, sector, name AS installation_name,
       verified_tonnes, reporting_date
FROM emissions
JOIN installations USING (installation_id)
