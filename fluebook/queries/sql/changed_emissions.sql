-- The stored emissions after each key's last valid change.
WITH deciding AS (
    SELECT * FROM emission_changes
    WHERE change_kind = 'delete'
       OR (change_kind IN ('insert', 'update') AND verified_tonnes IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type
                               ORDER BY change_id DESC) = 1
)
SELECT installation_id, year, activity_type, verified_tonnes, reporting_date,
       change_id AS last_change_id
FROM deciding WHERE change_kind <> 'delete'
UNION ALL
SELECT installation_id, year, activity_type, verified_tonnes, reporting_date, NULL
FROM emissions ANTI JOIN deciding USING (installation_id, year, activity_type)
