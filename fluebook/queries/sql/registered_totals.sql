-- Tonnes per registered installation and year.
SELECT installation_id, name AS installation_name, country_code, sector, year, tonnes
FROM ${installation_totals} AS t
JOIN installations USING (installation_id)
