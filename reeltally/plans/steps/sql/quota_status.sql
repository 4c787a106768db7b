-- uses: posting_quota
SELECT period_type, actual_videos, target_videos, status, count(*) AS periods
FROM posting_quota
GROUP BY ALL
