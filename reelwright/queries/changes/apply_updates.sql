SELECT * EXCLUDE (is_removed, update_id)
FROM ${catalog_states}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1 AND NOT is_removed
