-- uses: dedup_exact_rows
SELECT
    row_number() OVER (ORDER BY response_id, item_no)::INT AS row_no,
    month_label, channel_name, target_revenue, target_leads
FROM dedup_exact_rows
QUALIFY row_no <= 3
