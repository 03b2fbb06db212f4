-- uses: silver_crm_cust_info, next_customers
WITH waiting AS (
    SELECT sls_cust_id AS customer_id, count(*) AS line_count
    FROM crm_sales_details
    ANTI JOIN silver_crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    (SELECT count(*) FROM silver_crm_cust_info) + row_number() OVER (ORDER BY customer_id) AS customer_key,
    if(cst_id IS NULL, 'pending', 'resolved') AS status,
    cst_key AS customer_number,
    cst_firstname AS first_name,
    cst_lastname AS last_name,
    line_count
FROM waiting
LEFT JOIN next_customers ON cst_id = customer_id
