-- uses: silver_crm_cust_info, silver_erp_cust_az12, silver_erp_loc_a101
SELECT cst_id, cst_key, cst_gndr, gen, bdate, cntry
FROM silver_crm_cust_info
LEFT JOIN silver_erp_cust_az12 AS details ON details.cid = cst_key
LEFT JOIN silver_erp_loc_a101 AS locations ON locations.cid = cst_key
