SELECT * FROM tiktok_sales
