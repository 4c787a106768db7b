-- Every stage of reading a customer source, for the `spellings` of the including statement.
WITH searched AS (
    SELECT
        *,
        '\s\v\x{85}\pZ' AS blank,
        'tiktok|tik[' || blank || '_.-]tok|tt|douyin|instagram|insta|ig|reels|reel' AS tags,
        coalesce(channel_raw, '') AS typed,
        regexp_replace(typed, '^[' || blank || ']+|[' || blank || ']+$', '', 'g') AS text,
        regexp_extract(text, '(?i)^(' || tags || ')', 1) AS leading_tag,
        regexp_extract(text, '(?i)[^\pL\pN_](' || tags || ')($|[^\pL\pN_])', 1) AS word_tag,
        regexp_replace(text, '(?i)^(' || tags || ')[' || blank || '_.:|-]*', '') AS rest
    FROM spellings
),
tagged AS (
    SELECT
        *,
        if(rest = '', text, rest) AS bare_name,
        CASE
            WHEN leading_tag || word_tag = '' THEN 'unknown'
            WHEN lower(leading_tag || word_tag)[1] IN ('t', 'd') THEN 'tiktok'
            ELSE 'instagram'
        END AS tagged_platform
    FROM searched
),
named AS (
    SELECT *, coalesce(
        (SELECT arg_min(maps_to, rule_id) FROM channel_rules
         WHERE rule_set = 'name_alias' AND match_text = lower(bare_name)),
        bare_name
    ) AS channel_name
    FROM tagged
)
SELECT *, coalesce(
    nullif(tagged_platform, 'unknown'),
    (SELECT arg_min(maps_to, rule_id) FROM channel_rules
     WHERE rule_set = 'known_platform' AND match_text = lower(channel_name)),
    'unknown'
) AS platform
FROM named
