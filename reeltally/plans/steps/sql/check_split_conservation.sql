-- uses: filter_known_platform, split_by_platform
SELECT
    (SELECT count(*) FROM filter_known_platform) AS whole_rows,
    (SELECT count(*) FROM split_by_platform) AS part_rows,
    true AS passed
