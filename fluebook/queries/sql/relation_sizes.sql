-- The row count of every relation that a build publishes.
SELECT 'stg_installations' AS relation, 'staging' AS layer, 'view' AS kind, count(*) AS row_count
FROM installations
UNION ALL SELECT 'stg_emissions', 'staging', 'view', count(*) FROM emissions
UNION ALL SELECT 'stg_allowances', 'staging', 'view', count(*) FROM allowances
UNION ALL SELECT 'int_emissions_joined', 'staging', 'view', count(*) FROM ${emissions_joined}
UNION ALL SELECT 'int_allowances_net', 'staging', 'view', count(*) FROM ${allowances_net}
UNION ALL SELECT 'snap_installations', 'staging', 'table', count(*) FROM installations
UNION ALL SELECT 'mart_country_emissions', 'mart', 'table', count(*) FROM ${country_emissions}
UNION ALL SELECT 'mart_sector_trends', 'mart', 'table', count(*) FROM ${sector_trends}
UNION ALL SELECT 'mart_top_emitters', 'mart', 'table', count(*) FROM ${top_emitters}
UNION ALL SELECT 'mart_compliance_gap', 'mart', 'table', count(*) FROM ${compliance_gap}
