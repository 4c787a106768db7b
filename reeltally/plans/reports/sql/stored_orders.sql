-- Both sales tables, with the platform set by origin and the keys that the rules give each name.
WITH both_tables AS (
    SELECT * REPLACE ('tiktok' AS platform) FROM tiktok_sales
    UNION ALL BY NAME
    SELECT * REPLACE ('instagram' AS platform) FROM instagram_sales
)
SELECT
    *,
    if(platform = 'instagram', trim(channel_name, ' '), coalesce(
        (SELECT arg_min(maps_to, rule_id) FROM channel_rules
         WHERE rule_set = 'sales_handle' AND lower(trim(channel_name, ' ')) LIKE match_text),
        lower(trim(channel_name, ' '))
    )) AS channel_key
FROM both_tables
