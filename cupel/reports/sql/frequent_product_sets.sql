WITH contents AS (
    SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_quantity > 0
),
singles AS (
    SELECT basket, [item] AS items, item,
        count(*) OVER (PARTITION BY item) / (SELECT count(DISTINCT basket) FROM contents) AS chance
    FROM contents
),
pairs AS (
    SELECT basket, a.items || b.items AS items, b.item, a.chance * b.chance AS chance
    FROM singles AS a JOIN singles AS b USING (basket)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item) >= 20
),
triples AS (
    SELECT basket, a.items || b.items AS items, b.item, a.chance * b.chance AS chance
    FROM pairs AS a JOIN singles AS b USING (basket)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item) >= 20
),
quadruples AS (
    SELECT basket, a.items || b.items AS items, b.item, a.chance * b.chance AS chance
    FROM triples AS a JOIN singles AS b USING (basket)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item) >= 20
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    count(*) AS order_count, count(*) / (SELECT count(DISTINCT basket) FROM contents) / min(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items
