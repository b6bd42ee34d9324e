WITH totals AS (
    SELECT export_id, checkout_year, checkout_month, [title, material_type] AS item, sum(coalesce(n, 0))::BIGINT AS total
    FROM download_records
    WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
    GROUP BY ALL
), comparisons AS (
    SELECT *, lag(export_id) OVER (PARTITION BY checkout_year, checkout_month ORDER BY export_id) AS previous_export_id
    FROM (SELECT DISTINCT export_id, checkout_year, checkout_month FROM totals)
    QUALIFY previous_export_id IS NOT NULL
), later AS (
    SELECT * FROM comparisons JOIN totals USING (export_id, checkout_year, checkout_month)
), earlier AS (
    SELECT * FROM comparisons JOIN totals t (previous_export_id) USING (previous_export_id, checkout_year, checkout_month)
)
SELECT export_id, previous_export_id, checkout_year, checkout_month, item[1] AS title, item[2] AS material_type,
       CASE WHEN earlier.total IS NULL THEN 'added' WHEN later.total IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       earlier.total AS previous_checkouts, later.total AS total_checkouts
FROM earlier FULL JOIN later USING (export_id, previous_export_id, checkout_year, checkout_month, item)
WHERE earlier.total IS DISTINCT FROM later.total
