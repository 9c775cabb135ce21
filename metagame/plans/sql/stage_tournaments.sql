SELECT tournament_id, name, started_at, organizer, format, n_players FROM tournaments
