-- Every product version, cleaned, with its raw key and its place in that key's history.
SELECT
    r.prd_key AS raw_key,
    row_number() OVER history AS place,
    prd_id,
    translate(left(r.prd_key, 5), '-', '_') AS cat_id,
    r.prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(r.prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sale', 'T': 'Touring'}[upper(trim(r.prd_line, ' '))], 'n/a'
    ) AS prd_line,
    prd_start_dt,
    lead(prd_start_dt - 1) OVER history AS prd_end_dt
FROM crm_prd_info AS r
WINDOW history AS (
    PARTITION BY r.prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
        r.prd_cost NULLS FIRST, r.prd_line NULLS FIRST
)
