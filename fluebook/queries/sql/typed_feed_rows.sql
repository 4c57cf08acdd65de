-- The rows of all feeds, typed, with the number of columns that keep each from being loaded.
SELECT feed, line_no, source_file,
       max(cell) FILTER (column_name = 'installation_id') AS id_cell,
       max(as_text) FILTER (column_name = 'installation_id') AS installation_id,
       max(as_text) FILTER (column_name = 'name') AS name,
       max(as_text) FILTER (column_name = 'country_code') AS country_code,
       max(as_text) FILTER (column_name = 'sector') AS sector,
       max(as_number) FILTER (column_name = 'latitude') AS latitude,
       max(as_number) FILTER (column_name = 'longitude') AS longitude,
       max(as_year) FILTER (column_name = 'year') AS year,
       max(as_number) FILTER (column_name = 'year') AS year_number,
       max(as_text) FILTER (column_name = 'activity_type') AS activity_type,
       max(as_number) FILTER (column_name = 'verified_tonnes') AS verified_tonnes,
       max(as_date) FILTER (column_name = 'reporting_date') AS reporting_date,
       max(as_text) FILTER (column_name = 'reporting_date') AS date_text,
       max(as_number) FILTER (column_name = 'allocated_tonnes') AS allocated_tonnes,
       max(as_number) FILTER (column_name = 'surrendered_tonnes') AS surrendered_tonnes,
       count(broken_rule)::INTEGER AS failed_columns
FROM ${judged_cells}
GROUP BY feed, line_no, source_file
