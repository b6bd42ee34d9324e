SELECT title, material_type, checkout_year, checkout_month, sum(n)::BIGINT AS total_checkouts,
       NULL::BIGINT AS revision_id
FROM counted c
ANTI JOIN last_revisions r
  ON c.title IS NOT DISTINCT FROM r.title AND c.material_type IS NOT DISTINCT FROM r.material_type
 AND c.checkout_year IS NOT DISTINCT FROM r.checkout_year AND c.checkout_month IS NOT DISTINCT FROM r.checkout_month
GROUP BY ALL
UNION ALL
SELECT title, material_type, checkout_year, checkout_month, n, revision_id
FROM last_revisions
WHERE change_kind = 'upsert'
