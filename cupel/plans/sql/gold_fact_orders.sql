-- uses: silver_crm_sales_details, gold_dim_customers
WITH buyers AS (
    SELECT sls_ord_num, sls_cust_id AS customer_id
    FROM silver_crm_sales_details
    WHERE sls_cust_id IS NOT NULL
    GROUP BY sls_ord_num, sls_cust_id
    QUALIFY row_number() OVER (PARTITION BY sls_ord_num ORDER BY count(*) DESC, sls_cust_id) = 1
),
lowest_keys AS (SELECT customer_id, min(customer_key) AS customer_key FROM gold_dim_customers GROUP BY customer_id)
SELECT
    sls_ord_num AS order_number,
    customer_id,
    customer_key,
    min(sls_order_dt) AS order_date,
    max(sls_due_dt) AS due_date,
    CASE WHEN count(sls_ship_dt) = count(*) THEN max(sls_ship_dt) END AS completed_date,
    count(*) AS line_count,
    count(sls_ship_dt) AS shipped_lines,
    count(DISTINCT sls_prd_key) AS product_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    completed_date <= due_date AS on_time
FROM silver_crm_sales_details
LEFT JOIN buyers USING (sls_ord_num)
LEFT JOIN lowest_keys USING (customer_id)
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num, customer_id, customer_key
