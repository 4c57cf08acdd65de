-- Past forecasts of installations against their outcomes.
SELECT sector, horizon, count(*) AS case_count, avg(abs(tonnes - forecast_tonnes)) AS mae_tonnes,
       avg(abs(tonnes - origin_tonnes)) AS naive_mae_tonnes,
       avg(if(tonnes BETWEEN lower_band - 0.001 AND upper_band + 0.001, 100, 0)) AS coverage_pct
FROM ${projected_lines} AS p
JOIN ${registered_totals} AS t ON t.installation_id = p.labels[1] AND t.year = p.year
WHERE level = 'installation'
GROUP BY ALL
