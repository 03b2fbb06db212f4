-- uses: silver_crm_sales_details, silver_crm_prd_info, silver_crm_cust_info
FROM (
    SELECT * EXCLUDE (dwh_create_date), concat_ws(
        ',',
        if(sls_order_dt IS NULL, 'missing_date', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
        if(least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price, NULL, 'measures'),
        if(sls_prd_key IN (SELECT prd_key FROM silver_crm_prd_info), NULL, 'unknown_product'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_crm_cust_info), NULL, 'unknown_customer')
    ) AS reasons
    FROM silver_crm_sales_details
)
WHERE reasons <> ''
