-- uses: silver_crm_prd_info
SELECT prd_id, cat_id, prd_key, prd_nm FROM silver_crm_prd_info WHERE prd_end_dt IS NULL
