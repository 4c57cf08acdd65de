-- Each annual change, scored against the finite ones among the three before it.
WITH changes AS (
    SELECT *, lag(tonnes) OVER (PARTITION BY level, labels ORDER BY year) AS previous,
           CASE WHEN previous <> 0 THEN (tonnes / previous - 1) * 100
                WHEN previous = 0 AND tonnes > 0 THEN 'inf'::DOUBLE
                WHEN previous = 0 AND tonnes < 0 THEN '-inf'::DOUBLE END AS yoy_pct
    FROM ${annual_series}
), baselines AS (
    SELECT *, list(yoy_pct) FILTER (isfinite(yoy_pct)) OVER (
        PARTITION BY level, labels ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline
    FROM changes
)
SELECT level, labels, year, tonnes AS total_emissions_tonnes, yoy_pct,
       CASE WHEN list_min(baseline) < list_max(baseline)
            THEN (yoy_pct - list_avg(baseline)) / list_stddev_samp(baseline) END AS z_score,
       CASE WHEN abs(z_score) > 4 THEN 'critical' WHEN abs(z_score) > 2.5 THEN 'warning' END AS severity
FROM baselines
