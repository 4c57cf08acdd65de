-- The five largest moves behind each flagged country-year.
WITH moves AS (
    SELECT *, coalesce(later, 0) - coalesce(earlier, 0) AS change_tonnes
    FROM ${installation_steps} AS s
    SEMI JOIN ${country_anomalies} AS a USING (country_code, year)
)
SELECT country_code, year,
       (row_number() OVER (PARTITION BY country_code, year
                           ORDER BY abs(change_tonnes) DESC, installation_id))::INTEGER AS driver_rank,
       previous_year, installation_id, change_tonnes,
       change_tonnes * 100 / nullif(country_change, 0) AS share_pct
FROM moves
QUALIFY driver_rank <= 5
