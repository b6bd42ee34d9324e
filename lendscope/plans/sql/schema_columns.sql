WITH columns AS (
    SELECT export_id, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
    FROM export_headers
), cells AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_integer
    FROM (
        SELECT export_id, line_no, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS value
        FROM export_records
    )
)
SELECT export_id, position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(is_integer) AND count(TRY_CAST(value AS INTEGER)) = count(value) THEN 'int'
            WHEN bool_and(is_integer) AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(line_no) - count(value) AS null_values
FROM columns LEFT JOIN cells USING (export_id, position)
GROUP BY export_id, position, column_name
