-- The headline figures of the newest year in each of four ranges.
WITH years AS (
    SELECT year_min, year_max, year, sum(verified_tonnes) AS tonnes,
           count(DISTINCT country_code) AS country_count,
           count(DISTINCT installation_id) AS installation_count
    FROM emissions
    JOIN installations USING (installation_id)
    JOIN (VALUES (2013, 2023), (2005, 2020), (2020, 2020), (2090, 2095)) AS r(year_min, year_max)
      ON year BETWEEN year_min AND year_max
    GROUP BY ALL
)
SELECT y.year_min, y.year_max, y.year AS latest_year, y.tonnes / 1e6 AS total_mt,
       coalesce((y.tonnes - p.tonnes) / nullif(p.tonnes, 0) * 100, 0) AS yoy_pct,
       y.country_count, y.installation_count
FROM years AS y
LEFT JOIN years AS p ON (p.year_min, p.year_max, p.year) = (y.year_min, y.year_max, y.year - 1)
QUALIFY y.year = max(y.year) OVER (PARTITION BY y.year_min, y.year_max)
