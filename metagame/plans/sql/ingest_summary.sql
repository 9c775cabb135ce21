SELECT id AS tournament_id, CAST(coalesce(len(players), 0) AS INTEGER) AS n_players,
       CAST(coalesce(len(list_filter(players, lambda p: coalesce(len(p.decklist), 0) > 0)), 0) AS INTEGER) AS n_decklists,
       CAST(coalesce(len(matches), 0) AS INTEGER) AS n_matches,
       CAST(coalesce(len(list_filter(matches, lambda m: coalesce(len(m.match_results), 0) < 2
             OR m.match_results[1].score IS NULL OR m.match_results[2].score IS NULL)), 0) AS INTEGER) AS n_bad_matches
FROM current_docs
