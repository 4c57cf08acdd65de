-- The allowance feed with its numeric cells parsed.
SELECT line_no, id_cell AS installation_id, year_number AS year, allocated_tonnes,
       surrendered_tonnes, source_file
FROM ${typed_feed_rows}
WHERE feed = 'allowances'
