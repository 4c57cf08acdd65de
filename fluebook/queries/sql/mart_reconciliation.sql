-- Each year's emission rows by the marts that they reach.
SELECT year,
       CASE WHEN i.sector IS NULL THEN 'unknown_installation'
            WHEN a.allocated_tonnes IS NULL THEN 'no_allowance'
            ELSE 'covered' END AS bucket,
       count(*) AS row_count, count(DISTINCT installation_id) AS installation_count,
       sum(e.verified_tonnes) AS verified_tonnes
FROM emissions AS e
LEFT JOIN installations AS i USING (installation_id)
LEFT JOIN allowances AS a USING (installation_id, year)
GROUP BY ALL
