-- The emission rows without a registered installation.
SELECT installation_id, year, activity_type, verified_tonnes
FROM emissions ANTI JOIN installations USING (installation_id)
