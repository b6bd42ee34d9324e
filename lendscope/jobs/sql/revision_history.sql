SELECT revision_id, title, material_type, checkout_year, checkout_month, n AS checkout_count,
       count_if(change_kind = 'upsert') OVER timeline::INTEGER AS version, revised_at AS valid_from,
       lead(revised_at) OVER timeline AS valid_to, lead(change_kind) OVER timeline AS ended_by
FROM known_revisions
WINDOW timeline AS (PARTITION BY title, material_type, checkout_year, checkout_month ORDER BY revised_at, revision_id)
QUALIFY change_kind = 'upsert'
