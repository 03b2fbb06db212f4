SELECT coalesce(sls_quantity, 0) AS quantity, count(*) AS row_count FROM crm_sales_details GROUP BY ALL
