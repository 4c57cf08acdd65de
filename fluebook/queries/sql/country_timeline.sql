-- Actuals, forecast and anomalies of all countries.
SELECT country_code, 'actual' AS series, year, tonnes FROM ${country_totals}
UNION ALL BY NAME
SELECT country_code, 'forecast' AS series, year, forecast_tonnes AS tonnes, lower_band, upper_band
FROM ${country_forecast}
UNION ALL BY NAME
SELECT country_code, 'anomaly' AS series, year, total_emissions_tonnes AS tonnes, z_score, severity
FROM ${country_anomalies}
