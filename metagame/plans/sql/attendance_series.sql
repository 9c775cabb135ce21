SELECT tournament_id, started_at, n_players FROM tournaments
