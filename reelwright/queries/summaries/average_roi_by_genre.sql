SELECT genre, avg(ROI) AS average_ROI FROM ${movie_roi} GROUP BY genre
