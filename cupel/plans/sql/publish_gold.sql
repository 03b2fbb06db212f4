-- uses: silver_crm_sales_details, customer_dimensions, gold_dim_products
WITH phases AS (SELECT unnest([1, 2]) AS phase),
published AS (
    SELECT extract_no AS phase, 'dim_customers' AS view_name, customer_key AS first_key, 0 AS second_key
    FROM customer_dimensions
    UNION ALL
    SELECT phase, 'dim_products', product_key, 0 FROM gold_dim_products, phases
    UNION ALL
    SELECT phase, 'fact_sales', customer_key, product_key
    FROM (FROM silver_crm_sales_details, phases)
    LEFT JOIN gold_dim_products ON product_number = sls_prd_key
    LEFT JOIN customer_dimensions ON customer_id = sls_cust_id AND extract_no = phase
)
SELECT phase, view_name, count(published.phase) AS row_count, count(first_key + second_key) AS keyed_rows,
    (coalesce(sum(first_key), 0) + coalesce(sum(second_key), 0))::BIGINT AS key_sum
FROM (SELECT phase, unnest(['dim_customers', 'dim_products', 'fact_sales']) AS view_name FROM phases)
LEFT JOIN published USING (phase, view_name)
GROUP BY ALL
