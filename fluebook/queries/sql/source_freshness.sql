-- The age of each raw table's newest load.
WITH newest(table_name, newest_loaded_at) AS (
    SELECT 'installations', max(_loaded_at) FROM installations
    UNION ALL SELECT 'emissions', max(_loaded_at) FROM emissions
    UNION ALL SELECT 'allowances', max(_loaded_at) FROM allowances
)
SELECT *,
       (epoch_us(TIMESTAMPTZ '2025-04-14 06:00:00+00') - epoch_us(newest_loaded_at)) // 1000000
           AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 30 * 86400 THEN 'error'
            WHEN age_seconds > 7 * 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM newest
