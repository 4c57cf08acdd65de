-- The freshly loaded tables take the names of the stored ones, so the marts are built over them.
WITH installations AS MATERIALIZED ${loaded_installations},
     emissions AS MATERIALIZED ${loaded_emissions},
     allowances AS MATERIALIZED ${loaded_allowances}
SELECT 'installations' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total_tonnes
FROM installations
UNION ALL SELECT 'emissions', count(*), sum(verified_tonnes) FROM emissions
UNION ALL SELECT 'allowances', count(*), sum(allocated_tonnes) FROM allowances
UNION ALL SELECT 'country_codes', count(*), NULL FROM country_codes
UNION ALL SELECT 'rejected_rows', count(*), NULL FROM ${unloadable_rows}
UNION ALL SELECT 'mart_country_emissions', count(*), sum(total_emissions_tonnes)
          FROM ${country_emissions}
UNION ALL SELECT 'mart_sector_trends', count(*), sum(total_emissions_tonnes) FROM ${sector_trends}
UNION ALL SELECT 'mart_top_emitters', count(*), sum(total_emissions_tonnes) FROM ${top_emitters}
UNION ALL SELECT 'mart_compliance_gap', count(*), sum(verified_tonnes) FROM ${compliance_gap}
UNION ALL SELECT 'mart_emissions_forecast', count(*), sum(forecast_tonnes) FROM ${country_forecast}
UNION ALL SELECT 'mart_emissions_anomalies', count(*), sum(total_emissions_tonnes)
          FROM ${country_anomalies}
