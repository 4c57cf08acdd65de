-- Each name, country or sector that differs from the installation's extract before.
WITH cells AS (
    SELECT DISTINCT installation_id, extracted_at, attribute, new_value
    FROM installation_extracts UNPIVOT (new_value FOR attribute IN (name, country_code, sector))
)
SELECT installation_id, extracted_at, attribute,
       lag(extracted_at) OVER runs AS previous_extracted_at,
       lag(new_value) OVER runs AS old_value, new_value
FROM cells
WINDOW runs AS (PARTITION BY installation_id, attribute ORDER BY extracted_at)
QUALIFY old_value <> new_value
