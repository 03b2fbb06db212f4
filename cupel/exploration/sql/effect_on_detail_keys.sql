SELECT cid, regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cleaned, count(*) AS row_count FROM erp_cust_az12 GROUP BY ALL
