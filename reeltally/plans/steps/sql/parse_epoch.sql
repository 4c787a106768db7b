-- uses: typed_values
SELECT date_text, count(*) AS occurrences, epoch(epoch_instant)::BIGINT AS instant
FROM typed_values
GROUP BY date_text, epoch_instant
