-- uses: bronze_quality_report, silver_crm_sales_details, silver_erp_cust_az12, silver_erp_loc_a101
WITH findings (check_name, silver_rows) AS (
    SELECT 'check_customer_primary_key', count(*) - count(DISTINCT cst_id) FROM silver_crm_cust_info
    UNION ALL SELECT 'check_customer_name_spaces', count(*)
    FROM silver_crm_cust_info WHERE regexp_matches(cst_firstname, '^ | $')
    UNION ALL SELECT 'check_product_name_spaces', count(*)
    FROM silver_crm_prd_info WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 'check_product_cost', count(*) FROM silver_crm_prd_info WHERE (prd_cost >= 0) IS NOT TRUE
    UNION ALL SELECT 'check_product_date_order', count(*) FROM silver_crm_prd_info WHERE prd_start_dt > prd_end_dt
    UNION ALL SELECT 'check_sales_product_fk', count(*) FROM check_sales_product_fk
    UNION ALL SELECT 'check_sales_date_order', count(*)
    FROM silver_crm_sales_details WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
    UNION ALL SELECT 'check_sales_measures', count(*)
    FROM silver_crm_sales_details
    WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price) IS NOT TRUE
    UNION ALL SELECT 'check_birthdate_range', count(DISTINCT bdate)
    FROM silver_erp_cust_az12 WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
    UNION ALL SELECT 'check_location_customer_fk', count(*)
    FROM silver_erp_loc_a101 WHERE cid <> ALL (SELECT cst_key FROM silver_crm_cust_info)
    UNION ALL SELECT 'check_category_spaces', count(*) FROM check_category_spaces
)
SELECT check_name, result_rows AS bronze_rows, silver_rows, if(silver_rows = 0, 'pass', 'fail') AS status
FROM findings
JOIN bronze_quality_report USING (check_name)
