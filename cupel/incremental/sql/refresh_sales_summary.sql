-- uses: merge_sales_changes, gold_dim_customers, gold_dim_products
SELECT year(sls_order_dt)::INT AS order_year, country, category,
    sum(sls_sales)::BIGINT AS sales_amount, sum(sls_quantity)::BIGINT AS quantity, count(*) AS line_count
FROM merge_sales_changes
LEFT JOIN gold_dim_products ON product_number = sls_prd_key
LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
GROUP BY ALL
