-- uses: filter_published
SELECT DISTINCT video_id, channel_key, editor_name, published_date FROM filter_published
