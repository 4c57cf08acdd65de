-- The 100 newest entries of the quarantine.
SELECT id, source_table, payload, error, _loaded_at,
       (row_number() OVER (ORDER BY _loaded_at DESC, id DESC))::INTEGER AS position
FROM rejected_rows
QUALIFY position <= 100
