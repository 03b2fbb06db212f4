SELECT
    CASE
        WHEN sls_sales::BIGINT + sls_quantity + sls_price IS NULL THEN 'missing'
        WHEN least(sls_sales, sls_quantity, sls_price) < 1 THEN 'not positive'
        WHEN sls_sales = sls_quantity::BIGINT * sls_price THEN 'none'
        ELSE 'mismatch'
    END AS fault,
    count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
