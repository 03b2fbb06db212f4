FROM crm_prd_info WHERE prd_start_dt IS NOT NULL AND prd_end_dt IS NULL
