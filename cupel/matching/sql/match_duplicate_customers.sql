-- uses: silver_crm_cust_info, silver_erp_cust_az12
-- DuckDB's levenshtein counts bytes, so each name is compared with what one deletion leaves of the other.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, lower(cst_firstname) AS first, lower(cst_lastname) AS last
    FROM silver_crm_cust_info
    JOIN silver_erp_cust_az12 ON cid = cst_key
    WHERE cst_firstname <> '' AND cst_lastname <> '' AND bdate >= DATE '1924-01-01'
),
pairs AS (
    SELECT a.cst_id AS cst_id_a, b.cst_id AS cst_id_b,
        if(a.first = b.first, a.last, a.first) AS x, if(a.first = b.first, b.last, b.first) AS y
    FROM people AS a
    JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
    WHERE a.first = b.first OR a.last = b.last
)
SELECT DISTINCT cst_id_a, cst_id_b, (x <> y)::INT AS name_distance
FROM pairs
WHERE list_bool_or([
    left(x, i) || substr(x, i + 2) IN (y, left(y, i) || substr(y, i + 2)) OR x = left(y, i) || substr(y, i + 2)
    FOR i IN range(greatest(length(x), length(y)))
])
