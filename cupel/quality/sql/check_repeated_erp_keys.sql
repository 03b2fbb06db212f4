-- uses: silver_erp_cust_az12, silver_erp_loc_a101
SELECT 'erp_cust_az12' AS table_name, cid, count(*) AS row_count, count(DISTINCT (cid, bdate, gen)) AS distinct_rows
FROM silver_erp_cust_az12 GROUP BY cid HAVING count(cid) > 1
UNION ALL
SELECT 'erp_loc_a101', cid, count(*), count(DISTINCT cntry)
FROM silver_erp_loc_a101 GROUP BY cid HAVING count(cid) > 1
