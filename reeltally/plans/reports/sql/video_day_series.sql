-- uses: video_looks
SELECT * FROM video_looks
WHERE video_id IS NOT NULL AND log_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id, log_date
    ORDER BY loaded_at DESC, total_views DESC, total_likes DESC, total_comments DESC,
        total_shares DESC, total_saves DESC, channel_key DESC, editor_name DESC,
        follower_count DESC, published_date DESC
) = 1
