SELECT tournament_id, player_id, n_matches, n_wins, n_draws FROM player_records
