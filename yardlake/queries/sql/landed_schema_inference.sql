-- uses: landed_members
SELECT field_name,
    count(*) FILTER (type = 'NULL') AS null_values,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT')) AS integer_values,
    count(*) FILTER (type = 'DOUBLE') AS fraction_values,
    count(*) FILTER (type = 'BOOLEAN') AS boolean_values,
    count(*) FILTER (type = 'VARCHAR') AS text_values,
    count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_values,
    CASE count(*) - null_values
        WHEN 0 THEN 'string'
        WHEN integer_values THEN 'bigint'
        WHEN integer_values + fraction_values THEN 'double'
        WHEN boolean_values THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM landed_members
GROUP BY field_name
