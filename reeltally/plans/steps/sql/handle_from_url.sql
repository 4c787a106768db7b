SELECT
    channel_name, count(*) AS occurrences,
    lower(trim(regexp_replace(channel_name, '^@|https?://(www\.)?tiktok\.example/@?', ''), ' '))
        AS handle
FROM video_snapshots
GROUP BY channel_name
