-- The stored emissions with their surrogate keys.
SELECT md5(installation_id || '-' || year || '-' || activity_type) AS emission_id, installation_id,
       year, activity_type, verified_tonnes, reporting_date, _loaded_at AS loaded_at
FROM emissions
