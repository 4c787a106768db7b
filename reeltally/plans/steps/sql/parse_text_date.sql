-- uses: typed_values
SELECT date_text, count(*) AS occurrences, epoch(text_instant)::BIGINT AS instant
FROM typed_values
GROUP BY date_text, text_instant
