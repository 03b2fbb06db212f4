-- The loaded order lines, which have no change id, and the feed's rows, all cleaned.
SELECT * REPLACE (
    if(sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_order_dt,
    if(sls_ship_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_ship_dt,
    if(sls_due_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_due_dt,
    coalesce(abs(sls_price::BIGINT) * sls_quantity, if(sls_sales > 0, sls_sales, NULL)) AS sls_sales,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
)
FROM (FROM crm_sales_feed UNION ALL BY NAME FROM crm_sales_details)
