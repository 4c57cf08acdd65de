-- The register under its modelled column names.
SELECT installation_id, name AS installation_name, country_code, sector, latitude, longitude,
       _loaded_at AS loaded_at
FROM installations
