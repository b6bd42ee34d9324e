SELECT title, material_type, checkout_year, checkout_month, revision_id, revised_at,
       change_kind = 'delete' AS is_deleted, if(change_kind = 'delete', NULL, n) AS checkout_count, revisions
FROM last_revisions
