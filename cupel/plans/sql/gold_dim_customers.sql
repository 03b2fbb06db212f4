-- uses: customer_dimensions
SELECT * EXCLUDE (extract_no) FROM customer_dimensions WHERE extract_no = 1
