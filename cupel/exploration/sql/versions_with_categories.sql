-- uses: silver_crm_prd_info
SELECT * EXCLUDE (dwh_create_date, id) FROM silver_crm_prd_info LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
