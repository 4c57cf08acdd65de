-- Every series, and the five stamped forecast rows that it has unless it is too short.
WITH series AS (
    SELECT 'country' AS series_level, country_code AS series_id, year FROM ${country_totals}
    UNION ALL SELECT 'installation', installation_id, year FROM ${installation_totals}
)
SELECT series_level, series_id, count(*) AS year_count, max(year) AS last_year,
       count(*) < 4 AS skipped,
       if(count(*) < 4, 0, 5)::BIGINT AS forecast_rows,
       if(count(*) < 4, NULL, 'forecast_task') AS _source_file,
       if(count(*) < 4, NULL, TIMESTAMPTZ '2025-04-14 06:00:00+00') AS _generated_at
FROM series
GROUP BY series_level, series_id
