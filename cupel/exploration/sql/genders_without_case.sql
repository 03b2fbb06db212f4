SELECT upper(gen) AS gender, count(*) AS row_count FROM erp_cust_az12 GROUP BY ALL
