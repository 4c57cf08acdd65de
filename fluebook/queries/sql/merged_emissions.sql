-- The stored reports with the delivered ones merged in. No date counts as the latest.
WITH compared AS (
    SELECT installation_id, year, activity_type, o, n,
           CASE WHEN o.verified_tonnes IS NULL THEN 'inserted'
                WHEN n.verified_tonnes IS NULL THEN 'untouched'
                WHEN coalesce(o.reporting_date, 'infinity') > coalesce(n.reporting_date, 'infinity')
                    THEN 'stale'
                WHEN o.verified_tonnes = n.verified_tonnes
                     AND o.reporting_date IS NOT DISTINCT FROM n.reporting_date THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM emissions AS o
    FULL JOIN ${loaded_emissions} AS n USING (installation_id, year, activity_type)
)
SELECT installation_id, year, activity_type,
       if(action IN ('untouched', 'stale'), o.verified_tonnes, n.verified_tonnes) AS verified_tonnes,
       if(action IN ('untouched', 'stale'), o.reporting_date, n.reporting_date) AS reporting_date,
       action
FROM compared
