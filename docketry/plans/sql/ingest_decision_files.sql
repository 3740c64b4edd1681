-- uses: csv_records
SELECT * EXCLUDE (file_id, delivered_at) FROM csv_records
