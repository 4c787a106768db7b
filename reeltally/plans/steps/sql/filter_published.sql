-- uses: stage_video_stats
SELECT * FROM stage_video_stats WHERE published_date IS NOT NULL
