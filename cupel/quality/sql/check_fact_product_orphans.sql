-- uses: gold_fact_sales
FROM gold_fact_sales ANTI JOIN gold_dim_products USING (product_key)
