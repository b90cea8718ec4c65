SELECT * FROM ${filled_movies} WHERE greatest(budget_z, revenue_z, votes_z) <= 3
