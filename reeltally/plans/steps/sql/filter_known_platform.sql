-- uses: normalize_sales
SELECT * FROM normalize_sales WHERE platform IN ('tiktok', 'instagram')
