-- uses: raw_cells
SELECT record_id AS _id, _source_file, column_name FROM raw_cells WHERE value IS NULL
