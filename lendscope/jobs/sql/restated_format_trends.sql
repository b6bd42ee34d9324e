WITH entries AS (
    SELECT title, material_type, checkout_year, checkout_month, n AS reported, NULL AS corrected FROM counted
    UNION ALL
    SELECT title, material_type, checkout_year, checkout_month, NULL, if(change_kind = 'upsert', coalesce(n, 0), 0)
    FROM last_revisions
), keys AS (
    SELECT material_type, checkout_year, coalesce(sum(reported), 0) AS original,
           coalesce(max(corrected), sum(reported), 0) AS restated
    FROM entries
    WHERE checkout_year BETWEEN 2005 AND 2025
    GROUP BY title, material_type, checkout_year, checkout_month
)
SELECT checkout_year, coalesce(material_group, 'Other') AS material_group, sum(original)::BIGINT AS original_total,
       sum(restated)::BIGINT AS restated_total, count(*) FILTER (original <> restated) AS changed_keys
FROM keys LEFT JOIN group_labels ON material_group = material_type
GROUP BY ALL
