-- uses: silver_crm_cust_info, silver_crm_sales_details
WITH lines AS (
    SELECT cst_id, sls_order_dt, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY cst_id))::DATE AS cohort_month
    FROM silver_crm_sales_details
    JOIN silver_crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_order_dt IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT cst_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
    count(DISTINCT cst_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
