SELECT left(prd_key, 5) AS category_code, count(*) AS row_count FROM crm_prd_info GROUP BY ALL
