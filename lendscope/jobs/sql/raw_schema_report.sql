WITH columns AS (
    SELECT DISTINCT export_id, column_name, list_position(names, column_name) AS place
    FROM (SELECT *, unnest(names) AS column_name FROM export_headers)
    WHERE column_name <> ''
), judged AS (
    SELECT export_id, column_name, place, count(value) AS filled,
           max(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL THEN 1
                    WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 2
                    WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 3
                    WHEN value IS NOT NULL THEN 4 END) AS widest
    FROM (SELECT *, nullif(fields[place], '') AS value FROM columns LEFT JOIN export_records USING (export_id))
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (ORDER BY min((export_id, place)))::INTEGER AS position,
       coalesce(['int', 'bigint', 'double', 'string'][max(widest)], 'string') AS data_type, count(*) AS num_exports,
       ((SELECT count(*) FROM export_records) - sum(filled))::BIGINT AS null_values,
       count(DISTINCT widest) > 1 AS has_type_drift
FROM judged
GROUP BY column_name
