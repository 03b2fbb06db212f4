SELECT prd_key, prd_nm || ' #' || prd_id AS label FROM crm_prd_info
