-- Each cell with its readings as text, number, year and date, and the first rule that it breaks.
WITH present AS (
    SELECT *, CASE WHEN cell NOT IN ${missing_tokens} THEN cell END AS as_text FROM ${feed_cells}
), numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(trim(cell) AS DOUBLE))
                THEN try_cast(trim(cell) AS DOUBLE) END AS as_number,
           CASE WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
                THEN try_cast(cell AS DATE) END AS as_date
    FROM present
)
SELECT *, try_cast(trunc(as_number) AS INTEGER) AS as_year,
       CASE
           WHEN as_text IS NULL THEN
               if(column_name IN ('latitude', 'longitude', 'reporting_date'), NULL, 'not_null')
           WHEN column_name IN ('name', 'sector', 'activity_type') THEN NULL
           WHEN column_name = 'installation_id' THEN
               if(regexp_full_match(cell, 'EU[0-9]{6,}'), NULL, 'pattern')
           WHEN column_name = 'country_code' THEN
               if(cell IN ${accepted_countries}, NULL, 'accepted_values')
           WHEN column_name = 'reporting_date' THEN if(as_date IS NULL, 'type', NULL)
           WHEN as_number IS NULL OR (column_name = 'year' AND as_year IS NULL) THEN 'type'
           WHEN column_name = 'year' THEN if(as_year BETWEEN 2005 AND 2100, NULL, 'range')
           WHEN column_name = 'latitude' THEN if(abs(as_number) <= 90, NULL, 'range')
           WHEN column_name = 'longitude' THEN if(abs(as_number) <= 180, NULL, 'range')
           WHEN as_number < 0 THEN 'range'
       END AS broken_rule
FROM numbers
