-- uses: silver_crm_prd_info
FROM crm_sales_details WHERE sls_prd_key <> ALL (SELECT prd_key FROM silver_crm_prd_info)
