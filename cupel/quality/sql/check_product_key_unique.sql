-- uses: gold_dim_products
SELECT product_number AS prd_key, count(*) AS row_count FROM gold_dim_products GROUP BY ALL HAVING row_count > 1
