-- Video snapshots under a clean handle, with their time of arrival.
-- uses: alias_handle
SELECT
    video_id, channel_key, editor_name,
    COLUMNS('^(view|like|comment|share|save)_count$') AS 'total_\1s',
    follower_count, log_date, published_date, loaded_at
FROM video_snapshots
LEFT JOIN alias_handle USING (channel_name)
