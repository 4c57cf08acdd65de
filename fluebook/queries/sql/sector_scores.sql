-- Every scored change of each sector within a country.
SELECT labels[1] AS sector, labels[2] AS country_code, * EXCLUDE (level, labels, severity)
FROM ${scored_series}
WHERE level = 'sector'
