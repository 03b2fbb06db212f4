SELECT length(rtrim(sls_prd_key, ' '))::INT AS product_length, length(sls_order_dt::TEXT)::INT AS date_length,
    count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
