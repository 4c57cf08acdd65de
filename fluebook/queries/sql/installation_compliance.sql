-- Gap, shortfall and status per registered installation and year.
SELECT installation_id, year, country_code,
       coalesce(a.allocated_tonnes, 0) AS allocated_tonnes,
       coalesce(a.surrendered_tonnes, 0) AS surrendered_tonnes,
       coalesce(tonnes, 0) AS verified_tonnes,
       coalesce(a.allocated_tonnes, 0) - verified_tonnes AS compliance_gap_tonnes,
       greatest(0, verified_tonnes - coalesce(a.surrendered_tonnes, 0)) AS shortfall_tonnes,
       CASE WHEN a.allocated_tonnes IS NULL THEN 'no_allowance'
            WHEN tonnes IS NULL THEN 'no_report'
            WHEN shortfall_tonnes > 0.001 THEN 'short'
            ELSE 'covered' END AS status
FROM allowances AS a
FULL JOIN ${installation_totals} AS t USING (installation_id, year)
JOIN installations USING (installation_id)
