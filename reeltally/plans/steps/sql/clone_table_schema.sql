SELECT * FROM instagram_sales
