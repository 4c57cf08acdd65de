-- Distinct changes in 24-hour windows that start every six hours.
WITH changes AS (
    SELECT DISTINCT change_id, change_kind, changed_at,
           (epoch_us(captured_at) - epoch_us(changed_at)) // 1000000 AS lag_seconds
    FROM emission_changes
)
SELECT to_timestamp((floor(epoch(changed_at) / 21600) - back) * 21600) AS window_start, change_kind,
       count(*) AS change_count, count(*) FILTER (lag_seconds > 3600) AS late_count,
       max(lag_seconds) AS max_lag_seconds
FROM changes, generate_series(0, 3) AS windows(back)
GROUP BY ALL
