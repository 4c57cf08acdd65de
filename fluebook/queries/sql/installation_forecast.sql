-- Each installation's next five years.
SELECT labels[1] AS installation_id, year, forecast_tonnes, lower_band, upper_band,
       'ols_linear' AS model
FROM ${projected_lines}
WHERE level = 'installation' AND is_last
