-- Rows and tonnes per year of the raw emissions, the marts and the outlook.
SELECT table_name, year, count(*) AS row_count, sum(tonnes) AS total_tonnes
FROM (
    SELECT 'emissions' AS table_name, year, verified_tonnes AS tonnes FROM emissions
    UNION ALL SELECT 'mart_country_emissions', year, total_emissions_tonnes FROM ${country_emissions}
    UNION ALL SELECT 'mart_sector_trends', year, total_emissions_tonnes FROM ${sector_trends}
    UNION ALL SELECT 'mart_top_emitters', year, total_emissions_tonnes FROM ${top_emitters}
    UNION ALL SELECT 'mart_compliance_gap', year, verified_tonnes FROM ${compliance_gap}
    UNION ALL SELECT 'mart_emissions_forecast', year, forecast_tonnes FROM ${country_forecast}
    UNION ALL SELECT 'mart_emissions_anomalies', year, total_emissions_tonnes
              FROM ${country_anomalies}
)
GROUP BY ALL
