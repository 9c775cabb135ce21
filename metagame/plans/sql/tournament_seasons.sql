SELECT tournament_id, season_rank, season FROM seasons
