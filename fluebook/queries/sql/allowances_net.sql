-- The allowance rows of registered installations, with their net position.
SELECT allowance_id, installation_id, country_code, sector, year, allocated_tonnes,
       surrendered_tonnes, allocated_tonnes - surrendered_tonnes AS net_position
FROM ${stg_allowances} AS a
JOIN installations USING (installation_id)
