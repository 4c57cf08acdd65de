-- The latest usable report per key. Dates are compared as text.
SELECT line_no, installation_id, year, activity_type, verified_tonnes, date_text AS reporting_date
FROM ${typed_feed_rows}
WHERE feed = 'emissions' AND installation_id IS NOT NULL AND year IS NOT NULL
  AND verified_tonnes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type
                           ORDER BY date_text DESC NULLS FIRST, line_no DESC) = 1
