-- The standing reports per year and unit, as they are loaded and as they would be converted.
SELECT r.year, unit, coalesce(unit IN ('t', 'tonnes', 'kt', 'Mt'), false) AS unit_known,
       count(*) AS report_count, sum(r.verified_tonnes) AS loaded_tonnes,
       sum(c.verified_tonnes) AS converted_tonnes,
       converted_tonnes - loaded_tonnes AS understated_tonnes
FROM ${ingested_reports} AS r
JOIN ${reports_in_tonnes} AS c USING (line_no)
JOIN emission_feed USING (line_no)
GROUP BY r.year, unit
