-- The feed rows that a load quarantines.
SELECT 'raw.' || feed AS source_table, line_no, id_cell AS installation_id, failed_columns,
       TIMESTAMPTZ '2025-04-14 06:00:00+00' AS _loaded_at
FROM ${typed_feed_rows}
WHERE feed <> 'replay' AND failed_columns > 0
