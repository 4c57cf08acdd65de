-- A version for each extract that differs from the installation's extract before.
WITH openings AS (
    SELECT * FROM (SELECT DISTINCT * FROM installation_extracts)
    QUALIFY [name, country_code, sector] IS DISTINCT FROM
            lag([name, country_code, sector]) OVER (PARTITION BY installation_id ORDER BY extracted_at)
)
SELECT installation_id, extracted_at AS valid_from, lead(extracted_at) OVER versions AS valid_to,
       extracted_at AS updated_at, name AS installation_name, country_code, sector, latitude,
       longitude,
       md5(concat_ws('-', installation_id, row_number() OVER versions, epoch_us(extracted_at)))
           AS scd_id
FROM openings
WINDOW versions AS (PARTITION BY installation_id ORDER BY extracted_at)
