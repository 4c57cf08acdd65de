-- Tonnes per installation and year, registered or not.
SELECT installation_id, year, sum(verified_tonnes) AS tonnes FROM emissions GROUP BY ALL
