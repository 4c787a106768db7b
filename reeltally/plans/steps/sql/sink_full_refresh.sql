SELECT * FROM tiktok_sales WHERE NOT EXISTS (FROM legacy_sales)
UNION ALL BY NAME
SELECT * FROM legacy_sales
