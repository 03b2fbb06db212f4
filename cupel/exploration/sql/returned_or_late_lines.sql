FROM crm_sales_details WHERE sls_ship_dt > nullif(sls_due_dt, 0) OR sls_ship_dt = 0 OR sls_quantity < 1
