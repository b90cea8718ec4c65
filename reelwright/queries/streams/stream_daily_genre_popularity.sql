SELECT make_timestamp(epoch_us(updated_at))::DATE AS update_date, item AS genre, count(*) AS update_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(updated_at) > 86400e6) AS late_count,
    avg(popularity) AS average_popularity, max(popularity) AS max_popularity
FROM (SELECT DISTINCT *, genres AS list_text FROM movie_updates WHERE NOT is_removed), LATERAL ${tidy_items}
GROUP BY ALL
