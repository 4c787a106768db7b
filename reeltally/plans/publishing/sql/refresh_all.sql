-- uses: ingest_sales
WITH tiktok_sales AS (
    SELECT * EXCLUDE (table_name) FROM ingest_sales WHERE table_name = 'tiktok_sales'
),
instagram_sales AS (
    SELECT * EXCLUDE (table_name) FROM ingest_sales WHERE table_name = 'instagram_sales'
),
rebuilt AS (
-- include: build_reports
)
SELECT (SELECT max(snapshot_id) FROM loadable_snapshots) AS snapshot_id, *
FROM (
    SELECT * FROM rebuilt
    UNION ALL
    SELECT 'tiktok_sales', 'table', count(*), sum(revenue), NULL FROM tiktok_sales
    UNION ALL
    SELECT 'instagram_sales', 'table', count(*), sum(revenue), NULL FROM instagram_sales
)
WHERE EXISTS (FROM loadable_snapshots)
