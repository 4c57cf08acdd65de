-- The least-squares line through each installation's whole series.
SELECT labels[1] AS installation_id, year_count, origin AS last_year, slope, intercept, stderr
FROM ${fitted_lines}
WHERE level = 'installation' AND is_last
