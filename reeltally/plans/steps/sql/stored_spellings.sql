-- Each customer source of the stored orders, with every stage of its reading.
-- uses: stored_sales_tables
WITH spellings AS (
    SELECT channel_raw, count(*) AS occurrences FROM stored_sales_tables GROUP BY channel_raw
)
SELECT * FROM (
-- include: source_spellings
)
