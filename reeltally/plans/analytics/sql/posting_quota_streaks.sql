-- uses: posting_quota
WITH weekly AS (SELECT * FROM posting_quota WHERE period_type = 'WEEKLY'),
calendar AS (
    SELECT
        channel_key, editor_name,
        unnest(generate_series(min(period_start), max(period_start), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM weekly
    GROUP BY channel_key, editor_name
),
filled AS (
    SELECT
        calendar.*, coalesce(actual_videos, 0) AS actual_videos, coalesce(status, 'FAIL') AS status
    FROM calendar
    LEFT JOIN weekly
        ON weekly.channel_key IS NOT DISTINCT FROM calendar.channel_key
        AND weekly.editor_name IS NOT DISTINCT FROM calendar.editor_name
        AND period_start = week_start
)
SELECT
    * EXCLUDE (run),
    row_number() OVER (PARTITION BY channel_key, editor_name, status, run ORDER BY week_start)::INT
        AS streak
FROM (
    SELECT *, week_start - 7 * row_number() OVER (
        PARTITION BY channel_key, editor_name, status ORDER BY week_start
    )::INT AS run
    FROM filled
)
