SELECT m.*, item AS genre FROM (SELECT *, genres AS list_text FROM ${eligible_movies}) m, LATERAL ${tidy_items}
