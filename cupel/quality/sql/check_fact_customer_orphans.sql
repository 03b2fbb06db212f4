-- uses: gold_fact_sales
FROM gold_fact_sales ANTI JOIN gold_dim_customers USING (customer_key)
