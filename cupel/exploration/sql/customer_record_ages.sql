SELECT TIMESTAMP '2025-01-01' AS load_time, (DATE '2025-01-01' - cst_create_date)::INT AS age_days,
    count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
