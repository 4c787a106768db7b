-- uses: agg_weekly_posts, agg_monthly_posts
SELECT * FROM agg_weekly_posts
UNION ALL
SELECT * FROM agg_monthly_posts
