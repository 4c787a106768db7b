-- uses: stored_orders
SELECT
    platform, product_type, date_trunc('month', log_date)::DATE AS month_start, record_id,
    coalesce(sum(revenue), 0) AS revenue,
    count(*) OVER stratum AS stratum_orders,
    stratum_orders / least(stratum_orders, 20) AS weight
FROM stored_orders
WHERE record_id IS NOT NULL
GROUP BY platform, product_type, month_start, record_id
WINDOW stratum AS (PARTITION BY platform, product_type, month_start)
QUALIFY row_number() OVER (stratum ORDER BY md5(record_id), record_id) <= 20
