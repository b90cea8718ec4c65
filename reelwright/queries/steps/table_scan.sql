SELECT * FROM movie
