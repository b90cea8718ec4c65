SELECT m.*, item AS genre FROM (SELECT *, genres AS list_text FROM ${screened_movies}) m, LATERAL ${tidy_items}
