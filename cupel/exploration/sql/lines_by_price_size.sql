SELECT abs(sls_price::BIGINT) AS price_size, count(*) AS row_count FROM crm_sales_details GROUP BY ALL
