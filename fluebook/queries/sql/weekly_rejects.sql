-- Quarantine entries per table and week, with weeks starting on Monday at 06:00 UTC.
WITH errors AS (
    SELECT source_table, error, count(*) AS entries,
           (date_trunc('week', (_loaded_at AT TIME ZONE 'UTC') - INTERVAL 6 HOUR)::TIMESTAMP
               + INTERVAL 6 HOUR) AT TIME ZONE 'UTC' AS week_start
    FROM rejected_rows
    GROUP BY ALL
)
SELECT source_table, week_start, sum(entries)::BIGINT AS rejected_count,
       (sum(sum(entries)) OVER (PARTITION BY source_table ORDER BY week_start))::BIGINT
           AS total_so_far,
       first(error ORDER BY entries DESC, error) AS top_error
FROM errors
GROUP BY source_table, week_start
