SELECT DISTINCT cntry FROM erp_loc_a101 ORDER BY ALL NULLS FIRST
