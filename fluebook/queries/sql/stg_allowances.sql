-- The stored allowances with their surrogate keys.
SELECT md5(installation_id || '-' || year) AS allowance_id, installation_id, year, allocated_tonnes,
       surrendered_tonnes, _loaded_at AS loaded_at
FROM allowances
