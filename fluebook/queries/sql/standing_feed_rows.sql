-- Per feed and key, the loadable row that stands. Columns that a feed lacks are null throughout.
SELECT *, TIMESTAMPTZ '2025-04-14 06:00:00+00' AS _loaded_at, source_file AS _source_file
FROM ${typed_feed_rows}
WHERE failed_columns = 0
QUALIFY row_number() OVER (PARTITION BY feed, installation_id, year, activity_type
                           ORDER BY reporting_date DESC NULLS FIRST, line_no DESC) = 1
