SELECT prd_start_dt - 1 AS cutover, count(*) AS row_count FROM crm_prd_info GROUP BY ALL
