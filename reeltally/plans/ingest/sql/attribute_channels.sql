-- uses: resolve_order_fields
WITH spellings AS (
    SELECT coalesce(channel_raw, '') AS channel_raw, count(*) AS records
    FROM resolve_order_fields
    GROUP BY ALL
)
SELECT channel_raw, platform, channel_name, records FROM (
-- include: source_spellings
)
