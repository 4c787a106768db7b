WITH cast_rows AS (
    SELECT
        *,
        [view_count, like_count, comment_count, share_count, save_count, follower_count] AS figures,
        list_transform(figures, lambda text: if(
            regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS BIGINT), NULL
        )) AS counts,
        list_transform([log_date, published_date], lambda text: if(
            regexp_full_match(text, ' *\d{4}-\d\d-\d\d *') AND NOT contains(text, '0000'),
            try_cast(text AS DATE), NULL
        )) AS days
    FROM video_scrapes
),
judged AS (
    SELECT *, coalesce(array_to_string(list_filter(
        ['view_count', 'like_count', 'comment_count', 'share_count', 'save_count',
         'follower_count', 'log_date', 'published_date'],
        lambda name, i: (figures || [log_date, published_date])[i] IS NOT NULL
            AND (counts::VARCHAR[] || days::VARCHAR[])[i] IS NULL
    ), ','), '') AS bad_columns
    FROM cast_rows
)
SELECT
    video_id, channel_name, editor_name,
    counts[1] AS view_count, counts[2] AS like_count, counts[3] AS comment_count,
    counts[4] AS share_count, counts[5] AS save_count, counts[6] AS follower_count,
    days[1] AS log_date, days[2] AS published_date, loaded_at,
    bad_columns = '' AS accepted, bad_columns
FROM judged
