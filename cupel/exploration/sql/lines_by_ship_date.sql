SELECT nullif(sls_ship_dt, 0) AS ship_date, count(*) AS row_count FROM crm_sales_details GROUP BY ALL
