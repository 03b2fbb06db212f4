-- uses: check_customer_join_fanout, profile_gender_sources, check_product_key_unique, check_fact_customer_orphans, check_fact_product_orphans
WITH findings (check_name, result_rows) AS (
    SELECT 'check_customer_join_fanout', count(*) FROM check_customer_join_fanout
    UNION ALL SELECT 'profile_gender_sources', count(*) FROM profile_gender_sources
    UNION ALL SELECT 'check_product_key_unique', count(*) FROM check_product_key_unique
    UNION ALL SELECT 'check_fact_customer_orphans', count(*) FROM check_fact_customer_orphans
    UNION ALL SELECT 'check_fact_product_orphans', count(*) FROM check_fact_product_orphans
)
SELECT *, if(check_name ^@ 'profile_', 'info', if(result_rows = 0, 'pass', 'fail')) AS status FROM findings
