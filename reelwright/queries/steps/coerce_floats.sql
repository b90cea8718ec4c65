SELECT raw_vote_average, vote_average, raw_popularity, popularity FROM ${typed_beside_raw}
