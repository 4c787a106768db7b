-- uses: normalize_sales
SELECT snapshot_id, platform, count(*) AS orders, sum(revenue) AS revenue
FROM normalize_sales
GROUP BY snapshot_id, ROLLUP (platform)
