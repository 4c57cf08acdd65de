-- The last row per installation id, with ids compared as they were delivered.
SELECT * FROM installation_feed
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY line_no DESC) = 1
