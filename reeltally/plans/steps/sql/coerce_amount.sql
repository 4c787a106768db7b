-- uses: typed_values
SELECT amount_text, count(*) AS occurrences, coalesce(amount, 0) AS revenue
FROM typed_values
GROUP BY amount_text, amount
