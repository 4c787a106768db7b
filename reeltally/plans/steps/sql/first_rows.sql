-- uses: dedup_exact_rows
SELECT row_number() OVER (ORDER BY response_id, item_no)::INT AS row_no, *
FROM dedup_exact_rows
QUALIFY row_no <= 3
