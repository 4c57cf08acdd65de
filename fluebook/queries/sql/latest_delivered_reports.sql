-- The standing report per key, with cells compared as they were delivered.
SELECT * FROM emission_feed
QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type
                           ORDER BY reporting_date DESC NULLS FIRST, line_no DESC) = 1
