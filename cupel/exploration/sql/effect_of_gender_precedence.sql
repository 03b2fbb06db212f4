-- uses: customers_with_all_sources
SELECT cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS cleaned, count(*) AS row_count
FROM customers_with_all_sources
GROUP BY ALL
