-- uses: tidy_customer_records
SELECT * EXCLUDE (extract_no, recency), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM tidy_customer_records
WHERE extract_no = 1 AND recency = 1
