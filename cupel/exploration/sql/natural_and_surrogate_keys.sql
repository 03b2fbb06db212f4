-- uses: gold_dim_customers, gold_dim_products
SELECT sls_ord_num AS order_number, sls_prd_key, product_key, sls_cust_id, customer_key
FROM crm_sales_details
LEFT JOIN gold_dim_products ON product_number = sls_prd_key
LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
