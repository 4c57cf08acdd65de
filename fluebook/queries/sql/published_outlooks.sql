-- The two outlook tables after a usual run, and after one with no horizon and threshold 4.
WITH anomalies AS ${country_anomalies}, runs(run_no, table_name, row_count, country_count, total_tonnes) AS (
    SELECT 1, 'mart_emissions_forecast', count(*), count(DISTINCT country_code), sum(forecast_tonnes)
    FROM ${country_forecast}
    UNION ALL
    SELECT 1, 'mart_emissions_anomalies', count(*), count(DISTINCT country_code),
           sum(total_emissions_tonnes)
    FROM anomalies
    UNION ALL
    SELECT 2, 'mart_emissions_forecast', 0, 0, NULL
    UNION ALL
    SELECT 2, 'mart_emissions_anomalies', count(*), count(DISTINCT country_code),
           sum(total_emissions_tonnes)
    FROM anomalies WHERE severity = 'critical'
)
SELECT *, CASE WHEN row_count > 0
               THEN TIMESTAMPTZ '2025-04-14 06:00:00+00' + to_hours(24 * (run_no - 1))
          END AS generated_at
FROM runs
