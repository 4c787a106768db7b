-- uses: distinct_projection
SELECT
    *,
    published_date - unnest([isodow(published_date), day(published_date)])::INT + 1 AS period_start,
    unnest(['WEEKLY', 'MONTHLY']) AS period_type
FROM distinct_projection
