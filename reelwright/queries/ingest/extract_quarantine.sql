SELECT raw_id, column_name, raw_value
FROM ${typing_outcomes}
WHERE outcome = 'unreadable' OR (outcome = 'missing' AND column_name = 'id')
