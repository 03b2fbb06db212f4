-- uses: silver_crm_cust_info, silver_erp_cust_az12
SELECT cid, bdate, gen FROM silver_erp_cust_az12 WHERE cid <> ALL (SELECT cst_key FROM silver_crm_cust_info)
