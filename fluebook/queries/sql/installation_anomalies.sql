-- The flagged changes of installations.
SELECT labels[1] AS installation_id, * EXCLUDE (level, labels)
FROM ${scored_series}
WHERE level = 'installation' AND severity IS NOT NULL
