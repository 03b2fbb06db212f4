FROM crm_prd_info ORDER BY prd_key NULLS FIRST, prd_start_dt NULLS FIRST, prd_id NULLS FIRST
