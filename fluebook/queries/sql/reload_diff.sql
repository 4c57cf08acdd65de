-- Where the delivered reports differ from the stored ones.
SELECT installation_id, year, activity_type,
       CASE WHEN o.verified_tonnes IS NULL THEN 'added'
            WHEN n.verified_tonnes IS NULL THEN 'removed'
            WHEN o.verified_tonnes <> n.verified_tonnes THEN 'restated'
            WHEN o.reporting_date IS DISTINCT FROM n.reporting_date THEN 'redated' END AS difference,
       o.verified_tonnes AS old_tonnes, n.verified_tonnes AS new_tonnes,
       o.reporting_date AS old_date, n.reporting_date AS new_date
FROM emissions AS o
FULL JOIN ${loaded_emissions} AS n USING (installation_id, year, activity_type)
WHERE difference IS NOT NULL
