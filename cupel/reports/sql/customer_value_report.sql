-- uses: silver_crm_cust_info, silver_crm_sales_details
WITH activity AS (
    SELECT cst_id AS customer_id, count(DISTINCT sls_ord_num) AS order_count,
        coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
        min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
        (DATE '2025-01-01' - last_order)::INT AS recency_days
    FROM silver_crm_cust_info
    LEFT JOIN (FROM silver_crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_order_dt < DATE '2025-01-01')
        ON sls_cust_id = cst_id
    GROUP BY cst_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM activity
WHERE order_count > 0
UNION ALL BY NAME
FROM activity WHERE order_count = 0
