-- The flagged changes of countries.
SELECT labels[1] AS country_code, * EXCLUDE (level, labels)
FROM ${scored_series}
WHERE level = 'country' AND severity IS NOT NULL
