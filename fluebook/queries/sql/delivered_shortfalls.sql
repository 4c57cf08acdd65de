-- The delivered installation-years that surrendered less than they emitted.
SELECT installation_id, year, sum(e.verified_tonnes) AS verified_tonnes, allocated_tonnes,
       surrendered_tonnes, sum(e.verified_tonnes) - surrendered_tonnes AS shortfall_tonnes
FROM ${loaded_emissions} AS e
JOIN ${loaded_allowances} AS a USING (installation_id, year)
GROUP BY installation_id, year, allocated_tonnes, surrendered_tonnes
HAVING shortfall_tonnes > 0.001
