SELECT p.country AS country, count(*) AS n_entries, count(DISTINCT p.id) AS n_players,
       count(DISTINCT tournament_id) AS n_tournaments
FROM doc_players GROUP BY p.country
