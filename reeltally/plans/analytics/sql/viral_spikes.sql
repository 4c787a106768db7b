-- uses: one_day_gains
SELECT
    today.video_id, today.log_date, today.channel_key, today.editor_name, today.gain,
    avg(greatest(earlier.gain, 0)) AS baseline
FROM one_day_gains today
JOIN one_day_gains earlier
    ON earlier.video_id = today.video_id
    AND earlier.log_date BETWEEN today.log_date - 7 AND today.log_date - 1
WHERE today.gain >= 1000
GROUP BY today.video_id, today.log_date, today.channel_key, today.editor_name, today.gain
HAVING count(*) >= 3 AND today.gain * count(*) >= 5 * sum(greatest(earlier.gain, 0))
