-- The violations of each constraint if the feeds and the lookup were stored as they are.
WITH declared AS (
    SELECT feed, constraint_kind, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES ('installations', 'not_null', 'installation_id name country_code sector'),
                 ('installations', 'type', 'latitude longitude'),
                 ('emissions', 'not_null', 'installation_id year activity_type verified_tonnes'),
                 ('emissions', 'type', 'year verified_tonnes reporting_date'),
                 ('allowances', 'not_null', 'installation_id year allocated_tonnes surrendered_tonnes'),
                 ('allowances', 'type', 'year allocated_tonnes surrendered_tonnes')
         ) AS listed(feed, constraint_kind, names)
), repeated_keys AS (
    SELECT feed FROM ${typed_feed_rows}
    WHERE installation_id IS NOT NULL
      AND (feed = 'installations' OR year IS NOT NULL)
      AND (feed <> 'emissions' OR activity_type IS NOT NULL)
    GROUP BY feed, installation_id, year, activity_type
    HAVING count(*) > 1
), counted(table_name, constraint_kind, column_name, violations) AS (
    SELECT feed, constraint_kind, column_name, count(*) FILTER (broken_rule = constraint_kind)
    FROM declared LEFT JOIN ${judged_cells} AS c USING (feed, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT feed, 'primary_key', 'key',
           (SELECT count(*) FROM repeated_keys AS k WHERE k.feed = declared.feed)
    FROM declared
    UNION ALL
    SELECT 'country_codes',
           unnest(['not_null', 'not_null', 'not_null', 'type', 'primary_key']),
           unnest(['country_code', 'country_name', 'population', 'population', 'key']),
           unnest([count(*) - count(country_code), count(*) - count(country_name),
                   count(*) - count(population), 0,
                   count(DISTINCT country_code) FILTER (copies > 1)])
    FROM (SELECT *, count(*) OVER (PARTITION BY country_code) AS copies FROM country_codes)
)
SELECT *, max(violations) OVER (PARTITION BY table_name) = 0 AS written FROM counted
