SELECT * FROM video_snapshots
