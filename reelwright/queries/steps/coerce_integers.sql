SELECT raw_id, id, raw_vote_count, vote_count, raw_revenue, revenue, raw_runtime, runtime, raw_budget, budget
FROM ${typed_beside_raw}
