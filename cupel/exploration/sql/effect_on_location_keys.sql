SELECT cid, translate(cid, '-', '') AS cleaned, count(*) AS row_count FROM erp_loc_a101 GROUP BY ALL
