WITH revised AS (
    SELECT r.*, coalesce(material_group, 'Other') AS material_group,
           (title, material_type, checkout_year, checkout_month) AS key,
           date_trunc('month', revised_at)::DATE AS made_in
    FROM known_revisions r LEFT JOIN group_labels ON material_group = material_type
    WHERE checkout_year BETWEEN 2005 AND 2025
), known_then AS (
    SELECT checkout_year, material_group, revised_month, key, if(change_kind = 'upsert', coalesce(n, 0), 0) AS value
    FROM (SELECT DISTINCT checkout_year, material_group, made_in AS revised_month FROM revised)
    JOIN revised USING (checkout_year, material_group)
    WHERE made_in <= revised_month
    QUALIFY row_number() OVER (PARTITION BY key, revised_month ORDER BY revised_at DESC, revision_id DESC) = 1
), moved AS (
    SELECT checkout_year, material_group, revised_month, sum(value - coalesce(original, 0)) AS so_far
    FROM known_then
    LEFT JOIN (
        SELECT (title, material_type, checkout_year, checkout_month) AS key, sum(n) AS original
        FROM counted
        GROUP BY ALL
    ) USING (key)
    GROUP BY ALL
)
SELECT checkout_year, material_group, revised_month,
       (so_far - lag(so_far, 1, 0) OVER in_time)::BIGINT AS movement,
       (coalesce(original, 0) + so_far)::BIGINT AS total_checkouts
FROM moved
LEFT JOIN (
    SELECT checkout_year, material_group, sum(n) AS original FROM counted GROUP BY ALL
) USING (checkout_year, material_group)
WINDOW in_time AS (PARTITION BY checkout_year, material_group ORDER BY revised_month)
