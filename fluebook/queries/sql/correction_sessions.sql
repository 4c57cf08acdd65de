-- An installation's distinct changes, split at pauses of more than 30 minutes.
WITH pauses AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (
        PARTITION BY installation_id ORDER BY changed_at) > 1800e6 AS after_pause
    FROM (SELECT DISTINCT * FROM emission_changes)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY installation_id ORDER BY changed_at)
        AS session_no
    FROM pauses
)
SELECT installation_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS change_count, count(*) FILTER (change_kind = 'delete') AS delete_count,
       min(year) AS earliest_year
FROM numbered
GROUP BY installation_id, session_no
