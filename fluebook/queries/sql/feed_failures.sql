-- Every failed validation check of the three feeds. Dates are not validated.
WITH cells AS (SELECT * FROM ${judged_cells} WHERE feed <> 'replay')
SELECT feed, line_no, column_name, broken_rule AS check_name, as_text AS failure_value
FROM cells
WHERE broken_rule IS NOT NULL AND column_name <> 'reporting_date'
UNION ALL
SELECT feed, line_no, column_name, 'unique', as_text
FROM cells
WHERE feed = 'installations' AND column_name = 'installation_id' AND as_text IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY as_text) > 1
