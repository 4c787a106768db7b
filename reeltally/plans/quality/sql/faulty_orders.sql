-- uses: newest_orders
SELECT response_id, item_no, record_id, fault, typed_text
FROM (
    SELECT
        *,
        unnest(['no_id', 'no_platform', 'bad_date', 'future_date', 'bad_amount', 'wrong_month'])
            AS fault,
        unnest([NULL, channel_text, date_text, date_text, amount_text, month_text]) AS typed_text,
        unnest([
            record_id IS NULL,
            platform = 'unknown',
            log_date IS NULL,
            log_date > (created_at + INTERVAL 7 HOUR)::DATE,
            amount IS NULL,
            month_label <> 'T' || month(log_date) || '/' || year(log_date)
        ]) AS applies
    FROM newest_orders
)
WHERE applies
