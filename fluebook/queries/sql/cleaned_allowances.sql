-- The last usable allowance row per installation and year.
SELECT line_no, installation_id, year, allocated_tonnes, surrendered_tonnes
FROM ${typed_feed_rows}
WHERE feed = 'allowances' AND installation_id IS NOT NULL AND year IS NOT NULL
  AND allocated_tonnes IS NOT NULL AND surrendered_tonnes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY installation_id, year ORDER BY line_no DESC) = 1
