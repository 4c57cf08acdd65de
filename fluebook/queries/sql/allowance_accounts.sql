-- The allowance rows of registered installations, beside that year's verified tonnes or 0.
SELECT country_code, sector, year, allocated_tonnes AS allocated, surrendered_tonnes AS surrendered,
       coalesce(tonnes, 0) AS verified
FROM allowances
JOIN installations USING (installation_id)
LEFT JOIN ${installation_totals} AS t USING (installation_id, year)
