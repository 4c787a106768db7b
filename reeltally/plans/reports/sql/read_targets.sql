-- The stored targets with their two amounts read as numbers, beside the text.
SELECT
    * EXCLUDE (spelling),
    if(regexp_full_match(target_revenue, spelling),
       try_cast(target_revenue AS DECIMAL(38, 6)), NULL) AS revenue_goal,
    if(regexp_full_match(target_leads, spelling),
       try_cast(target_leads AS DECIMAL(38, 6)), NULL) AS leads_goal
FROM (SELECT *, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS spelling FROM channel_targets)
