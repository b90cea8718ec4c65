SELECT * FROM ${genre_distribution}
