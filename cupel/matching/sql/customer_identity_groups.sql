-- uses: match_duplicate_customers
WITH RECURSIVE links (a, b) AS (
    SELECT cst_id_a, cst_id_b FROM match_duplicate_customers
    UNION ALL SELECT cst_id_b, cst_id_a FROM match_duplicate_customers
    UNION ALL
    SELECT one.cst_id, other.cst_id
    FROM silver_crm_cust_info AS one
    JOIN silver_crm_cust_info AS other USING (cst_key)
    WHERE trim(cst_key, ' ') <> ''
),
reachable (cst_id, other_id) AS (
    SELECT cst_id, cst_id FROM silver_crm_cust_info
    UNION
    SELECT cst_id, b FROM reachable JOIN links ON a = other_id
)
SELECT reachable.cst_id, min(other_id) AS group_id, count(*) AS group_size,
    first(other_id ORDER BY cst_create_date DESC NULLS LAST, other_id DESC) AS survivor_id
FROM reachable
JOIN silver_crm_cust_info AS member ON member.cst_id = other_id
GROUP BY reachable.cst_id
