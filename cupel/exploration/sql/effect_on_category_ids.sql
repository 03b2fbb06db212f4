SELECT prd_key, translate(left(prd_key, 5), '-', '_') AS cleaned, count(*) AS row_count FROM crm_prd_info GROUP BY ALL
