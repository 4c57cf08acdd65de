-- Each report's change on the previous one for the same installation and activity.
SELECT installation_id, activity_type, year, verified_tonnes,
       CASE WHEN previous <> 0 THEN (verified_tonnes / previous - 1) * 100
            WHEN previous = 0 AND verified_tonnes > 0 THEN 'inf'::DOUBLE
            WHEN previous = 0 AND verified_tonnes < 0 THEN '-inf'::DOUBLE
       END AS verified_tonnes_yoy_pct
FROM (SELECT *, lag(verified_tonnes) OVER (PARTITION BY installation_id, activity_type ORDER BY year)
                    AS previous
      FROM emissions)
