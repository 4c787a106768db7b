-- uses: handle_from_url
SELECT channel_name, occurrences, coalesce(arg_min(maps_to, rule_id), handle) AS channel_key
FROM handle_from_url
LEFT JOIN (FROM channel_rules WHERE rule_set = 'handle_alias') ON match_text = handle
GROUP BY channel_name, occurrences, handle
