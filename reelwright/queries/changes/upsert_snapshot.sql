SELECT * EXCLUDE (source)
FROM ${survivors_by_source}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source = 'snapshot' DESC) = 1
