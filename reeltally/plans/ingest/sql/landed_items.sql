-- The object items of both landed feeds, in document order. The target feed has no snapshot.
WITH pages AS (
    SELECT *, if(json_valid(body), body, '{}')::JSON -> '$.sources' AS sources
    FROM (SELECT * FROM feed_responses UNION ALL BY NAME SELECT * FROM target_responses)
    WHERE status = 200
),
regions AS (
    SELECT
        snapshot_id, feed, feed_pos, response_id,
        unnest(names) AS region, generate_subscripts(names, 1) AS region_no, unnest(lists) AS list
    FROM (
        SELECT
            *,
            if(json_type(sources) = 'ARRAY', [NULL], json_keys(sources)) AS names,
            if(json_type(sources) = 'ARRAY', [sources], json_extract(sources, '$.*')) AS lists
        FROM pages
    )
),
members AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS member_no
    FROM (SELECT * EXCLUDE (list), json_extract(list, '$[*]') AS items FROM regions)
)
SELECT
    snapshot_id, feed, feed_pos, response_id, region, item,
    coalesce(json_type(item, '$.fields') <> 'OBJECT', false) AS broken,
    row_number() OVER (PARTITION BY snapshot_id, response_id ORDER BY region_no, member_no)::INT - 1
        AS item_no
FROM members
WHERE json_type(item) = 'OBJECT'
