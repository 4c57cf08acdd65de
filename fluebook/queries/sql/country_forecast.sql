-- Each country's next five years.
SELECT labels[1] AS country_code, year, forecast_tonnes, lower_band, upper_band,
       'ols_linear' AS model
FROM ${projected_lines}
WHERE level = 'country' AND is_last
