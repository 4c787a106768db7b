-- uses: surviving_orders
SELECT
    feeds.snapshot_id,
    feeds.feed_pos,
    count(landed.item_no) AS fetched,
    count(landed.item_no) - count(kept.item_no) AS repeats_in_feed,
    count(kept.item_no) - count(sale.item_no) AS repeats_later,
    count(*) FILTER (platform NOT IN ('tiktok', 'instagram')) AS unknown_dropped,
    count(*) FILTER (platform = 'tiktok') AS tiktok_orders,
    count(*) FILTER (platform = 'instagram') AS instagram_orders,
    coalesce(sum(revenue) FILTER (platform = 'tiktok'), 0) AS tiktok_revenue,
    coalesce(sum(revenue) FILTER (platform = 'instagram'), 0) AS instagram_revenue,
    tiktok_revenue + instagram_revenue AS known_revenue
FROM (SELECT DISTINCT snapshot_id, feed_pos FROM feed_responses) feeds
LEFT JOIN unwrap_feed_records landed USING (snapshot_id, feed_pos)
LEFT JOIN dedup_within_feed kept
    ON kept.response_id = landed.response_id AND kept.item_no = landed.item_no
LEFT JOIN surviving_orders sale
    ON sale.response_id = landed.response_id AND sale.item_no = landed.item_no
GROUP BY feeds.snapshot_id, ROLLUP (feeds.feed_pos)
