SELECT sls_order_dt FROM crm_sales_details WHERE NOT regexp_full_match(sls_order_dt::TEXT, '[0-9]{8}')
