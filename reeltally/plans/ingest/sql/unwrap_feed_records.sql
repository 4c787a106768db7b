-- uses: landed_records
SELECT * EXCLUDE (headers, texts), len(headers)::INT AS cell_count
FROM landed_records
WHERE snapshot_id IS NOT NULL
