-- Five years ahead from every origin with at least four rows of history.
SELECT level, labels, is_last, origin_tonnes, horizon::INTEGER AS horizon,
       (origin + horizon)::INTEGER AS year,
       greatest(0, intercept + slope * year) AS forecast_tonnes,
       greatest(0, intercept + slope * year - 1.96 * stderr * sqrt(horizon)) AS lower_band,
       greatest(0, intercept + slope * year + 1.96 * stderr * sqrt(horizon)) AS upper_band
FROM ${fitted_lines} AS lines, generate_series(1, 5) AS ahead(horizon)
WHERE year_count >= 4
