SELECT number, if(regexp_full_match(number::TEXT, '[0-9]{8}'), try_strptime(number::TEXT, '%Y%m%d')::DATE, NULL) AS cleaned,
    count(*) AS row_count
FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS number FROM crm_sales_details)
GROUP BY ALL
