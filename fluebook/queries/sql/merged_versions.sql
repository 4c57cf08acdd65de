-- A version per stored installation, and another for each delivered one that differs.
WITH openings AS (
    SELECT *, 1 AS run FROM installations
    UNION ALL BY NAME
    SELECT *, 2 AS run
    FROM ${loaded_installations} AS delivered
    ANTI JOIN installations USING (installation_id, name, country_code, sector)
)
SELECT installation_id, (row_number() OVER versions)::INTEGER AS version_no,
       name AS installation_name, country_code, sector, latitude, longitude,
       _loaded_at AS valid_from, lead(_loaded_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY installation_id ORDER BY run)
