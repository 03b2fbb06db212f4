-- uses: tidy_product_versions
SELECT * EXCLUDE (raw_key, place), TIMESTAMP '2025-01-01' AS dwh_create_date FROM tidy_product_versions
