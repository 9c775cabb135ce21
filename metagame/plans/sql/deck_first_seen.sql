SELECT d.deck, min(t.started_at) AS first_seen, max(t.started_at) AS last_seen,
       count(DISTINCT d.tournament_id) AS n_tournaments, count(*) AS n_players,
       arg_min(d.tournament_id, (t.started_at, d.tournament_id)) AS first_tournament
FROM player_decks d JOIN tournaments t ON t.tournament_id = d.tournament_id
GROUP BY d.deck
