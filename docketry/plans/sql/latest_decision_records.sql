-- uses: csv_records
SELECT * EXCLUDE (file_id, delivered_at, _source_file, _file_hash, _ingested_at)
FROM csv_records
WHERE delivered_at = (SELECT max(delivered_at) FROM export_files)
