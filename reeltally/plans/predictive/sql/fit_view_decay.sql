-- uses: one_day_gains
SELECT
    video_id, count(*) AS points,
    0 - covar_pop(x, y) / var_pop(x) AS decay,
    exp(avg(y) + decay * avg(x)) AS launch_gain
FROM (
    SELECT video_id, ln(log_date - published_date + 1) AS x, ln(gain) AS y
    FROM one_day_gains
    WHERE gain > 0 AND log_date > published_date
)
GROUP BY video_id
HAVING count(DISTINCT x) >= 5
