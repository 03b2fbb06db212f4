-- uses: tidy_customer_records
SELECT * EXCLUDE (extract_no, recency) FROM tidy_customer_records WHERE extract_no = 2 AND recency = 1
