-- Every data line of the six tables' files, split into fields, with the reason to reject it, if any.
-- A layout gives each field's type, or the width of a text field.
WITH layouts (table_name, layout) AS (
    VALUES
        ('crm_cust_info', ['bigint', '50', '50', '50', '10', '10', 'date']),
        ('crm_prd_info', ['bigint', '50', '50', 'int', '10', 'date', 'date']),
        ('crm_sales_details', ['50', '50', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_cust_az12', ['50', 'date', '10']),
        ('erp_loc_a101', ['50', '50']),
        ('erp_px_cat_g1v2', ['50', '50', '50', '50'])
),
data_lines AS (
    SELECT regexp_extract(file_name, '^([^/]*)/', 1) AS table_name, file_name,
        if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS line_text
    FROM extract_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
SELECT table_name, file_name, line_text, string_split(line_text, ',') AS fields,
    CASE
        WHEN len(fields) <> len(layout) THEN 'field_count'
        WHEN list_bool_or(list_transform(fields, lambda field, i: field <> '' AND NOT CASE layout[i]
            WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'date' THEN length(field) = 10 AND try_cast(field AS DATE)::TEXT IS NOT DISTINCT FROM field
            ELSE true
        END)) THEN 'bad_value'
        WHEN list_bool_or(list_transform(fields, lambda field, i: length(field) > try_cast(layout[i] AS INT)))
            THEN 'too_long'
    END AS reason
FROM data_lines
JOIN layouts USING (table_name)
