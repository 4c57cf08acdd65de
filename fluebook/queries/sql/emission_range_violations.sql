-- Each emission row once per range test that it fails, as of 2025.
SELECT installation_id, year, activity_type, test_name, verified_tonnes, reporting_date
FROM emissions,
     LATERAL (VALUES ('between', verified_tonnes NOT BETWEEN 0 AND 1e8),
                     ('non_negative', verified_tonnes < 0),
                     ('year_range', year NOT BETWEEN 2005 AND 2026)) AS tests(test_name, failed)
WHERE failed
