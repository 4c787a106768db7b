SELECT
    loaded_at, count(*) AS occurrences,
    timezone('Asia/Ho_Chi_Minh', timezone('UTC', loaded_at))::DATE AS business_date
FROM video_snapshots
GROUP BY loaded_at
