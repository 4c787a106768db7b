-- uses: video_day_series
SELECT
    *,
    (gap_end - gap_start + 1)::INT AS missing_days,
    if(channel_key IS NULL, NULL, missing_days - (
        SELECT count(*) FROM (SELECT DISTINCT channel_key, log_date FROM video_day_series) seen
        WHERE seen.channel_key = gaps.channel_key AND seen.log_date BETWEEN gap_start AND gap_end
    ))::INT AS outage_days
FROM (
    SELECT
        video_id, channel_key, log_date + 1 AS gap_start,
        lead(log_date) OVER (PARTITION BY video_id ORDER BY log_date) - 1 AS gap_end
    FROM video_day_series
    QUALIFY gap_start <= gap_end
) gaps
