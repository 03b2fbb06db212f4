-- uses: gold_fact_sales
WITH lines AS (
    SELECT
        year(if(regexp_full_match(sls_order_dt::TEXT, '[0-9]{8}'), try_strptime(sls_order_dt::TEXT, '%Y%m%d'), NULL)) AS order_year,
        sls_sales,
        sls_price,
        coalesce(abs(sls_price::BIGINT) * sls_quantity, if(sls_sales > 0, sls_sales, NULL)) AS new_sales,
        if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS new_price
    FROM crm_sales_details
),
stacked AS (
    SELECT 'bronze' AS layer, * FROM lines
    UNION ALL BY NAME SELECT 'gold' AS layer, year(order_date) AS order_year, * FROM gold_fact_sales
)
SELECT
    order_year::INT AS order_year,
    count(*) FILTER (layer = 'bronze') AS bronze_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
    count(*) FILTER (sls_sales IS DISTINCT FROM new_sales OR sls_price IS DISTINCT FROM new_price) AS repaired_lines,
    coalesce(sum(new_sales), 0)::BIGINT AS silver_amount,
    count(*) FILTER (layer = 'gold') AS gold_lines,
    coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
    coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NULL), 0)::BIGINT AS unlinked_amount
FROM stacked
GROUP BY ALL
