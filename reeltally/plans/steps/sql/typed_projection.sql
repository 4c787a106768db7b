SELECT channel_name AS seller, log_date AS sold_on, revenue AS dong, created_at::DATE AS stored_on
FROM legacy_sales
