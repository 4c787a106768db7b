-- uses: snapshots_and_scrapes
WITH video_snapshots AS (SELECT * FROM snapshots_and_scrapes)
SELECT * FROM (
-- include: daily_performance
)
