-- uses: check_sales_measures
SELECT DISTINCT
    faulty.sls_sales AS old_sls_sales,
    sls_quantity,
    faulty.sls_price AS old_sls_price,
    coalesce(abs(old_sls_price::BIGINT) * sls_quantity, if(old_sls_sales > 0, old_sls_sales, NULL)) AS sls_sales,
    if(old_sls_price > 0, old_sls_price, old_sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
FROM check_sales_measures AS faulty
