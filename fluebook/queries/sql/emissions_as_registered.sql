-- Totals under the last extract up to each year, or the first if all are later.
WITH attributed AS (
    SELECT installation_id, year, tonnes,
           coalesce(arg_max([sector, country_code], extracted_at)
                        FILTER (year(extracted_at AT TIME ZONE 'UTC') <= year),
                    arg_min([sector, country_code], extracted_at)) AS at_the_time,
           arg_max([sector, country_code], extracted_at) AS nowadays
    FROM ${installation_totals} AS t
    JOIN installation_extracts USING (installation_id)
    GROUP BY installation_id, year, tonnes
)
SELECT at_the_time[1] AS sector, at_the_time[2] AS country_code, year,
       sum(tonnes) AS total_emissions_tonnes, count(*) AS installation_count,
       coalesce(sum(tonnes) FILTER (at_the_time <> nowadays), 0) AS reclassified_tonnes
FROM attributed
GROUP BY ALL
