-- uses: typed_values
SELECT boxes_text, routers_text, count(*) AS occurrences, device_count
FROM typed_values
GROUP BY ALL
