-- uses: dedup_exact_rows
SELECT * EXCLUDE (response_id, item_no) FROM dedup_exact_rows
UNION ALL
SELECT *, 0 FROM channel_targets WHERE NOT EXISTS (FROM dedup_exact_rows)
