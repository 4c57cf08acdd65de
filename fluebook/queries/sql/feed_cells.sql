-- One row per checked cell of the feeds, and of the quarantined emission rows (as feed "replay").
WITH replayed AS (
    SELECT id, column_name,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.' || column_name) END AS value
    FROM rejected_rows,
         unnest(['installation_id', 'year', 'activity_type', 'verified_tonnes', 'reporting_date'])
             AS names(column_name)
    WHERE source_table = 'raw.emissions'
)
SELECT 'installations' AS feed, line_no, source_file, column_name, cell
FROM installation_feed UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (installation_id, name, country_code, sector, latitude, longitude))
UNION ALL
SELECT 'emissions', line_no, source_file, column_name, cell
FROM emission_feed UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (installation_id, year, activity_type, verified_tonnes, reporting_date))
UNION ALL
SELECT 'allowances', line_no, source_file, column_name, cell
FROM allowance_feed UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (installation_id, year, allocated_tonnes, surrendered_tonnes))
UNION ALL
SELECT 'replay', id, NULL, column_name,
       CASE WHEN json_type(value) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(value, '$') END
FROM replayed
