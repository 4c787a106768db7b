SELECT 'tiktok_sales' AS table_name, * FROM tiktok_sales
UNION ALL
SELECT 'instagram_sales', * FROM instagram_sales
