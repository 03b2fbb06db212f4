-- uses: silver_crm_prd_info
SELECT id FROM erp_px_cat_g1v2 WHERE id <> ALL (SELECT cat_id FROM silver_crm_prd_info)
