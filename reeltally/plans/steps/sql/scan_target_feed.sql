-- uses: landed_cells
SELECT
    landed.response_id,
    landed.item_no,
    max(text) FILTER (header = 'month_label') AS month_label,
    max(text) FILTER (header = 'channel_name') AS channel_name,
    max(text) FILTER (header = 'target_revenue') AS target_revenue,
    max(text) FILTER (header = 'target_leads') AS target_leads,
    count(text) FILTER (
        header NOT IN ('month_label', 'channel_name', 'target_revenue', 'target_leads')
    )::INT AS other_cells
FROM (FROM landed_records WHERE snapshot_id IS NULL) landed
LEFT JOIN (FROM landed_cells WHERE snapshot_id IS NULL) USING (response_id, item_no)
GROUP BY ALL
