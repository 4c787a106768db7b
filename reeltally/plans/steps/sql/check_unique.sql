-- uses: stored_orders
SELECT platform, record_id, count(*) AS copies
FROM stored_orders
WHERE record_id IS NOT NULL
GROUP BY platform, record_id
HAVING copies > 1
