SELECT s.season, count(*) AS n_matches, count(*) FILTER (WHERE m.winner IS NULL) AS n_draws,
       count(*) FILTER (WHERE m.winner IS NULL) / count(*) AS draw_rate
FROM matches m LEFT JOIN seasons s ON s.tournament_id = m.tournament_id
GROUP BY s.season
