-- uses: validate_video_scrapes
SELECT * FROM video_snapshots
UNION ALL BY NAME
SELECT * EXCLUDE (accepted, bad_columns) FROM validate_video_scrapes WHERE accepted
