-- uses: gold_fact_sales
FROM gold_fact_sales
LEFT JOIN gold_dim_customers USING (customer_key)
LEFT JOIN gold_dim_products USING (product_key)
