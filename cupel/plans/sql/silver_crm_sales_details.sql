-- uses: tidy_order_lines
SELECT * EXCLUDE (change_id, changed_at, change_type), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM tidy_order_lines
WHERE change_id IS NULL
