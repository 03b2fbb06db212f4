SELECT trim(cntry, ' ') AS country, count(*) AS row_count FROM erp_loc_a101 GROUP BY ALL
