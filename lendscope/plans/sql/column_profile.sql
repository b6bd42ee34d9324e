WITH frequencies AS (
    SELECT column_name, value, count(*) AS num_rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM title_checkouts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(num_rows) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(num_rows) FILTER (value = ''), 0)::BIGINT AS empty_rows,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY num_rows DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(num_rows) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (SELECT column_name FROM (DESCRIBE title_checkouts)) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
