-- uses: typed_values
SELECT
    snapshot_id, response_id, item_no,
    if(
        instant >= TIMESTAMP '1678-01-01' AND instant < TIMESTAMP '2262-04-12',
        timezone('Asia/Ho_Chi_Minh', timezone('UTC', instant))::DATE, NULL
    ) AS log_date,
    coalesce(amount, 0) AS revenue,
    device_count
FROM (SELECT *, coalesce(epoch_instant, text_instant) AS instant FROM typed_values)
