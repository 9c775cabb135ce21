SELECT player_id, count(DISTINCT tournament_id) AS n_tournaments,
       CAST(coalesce(sum(n_matches), 0) AS BIGINT) AS n_matches,
       CAST(coalesce(sum(n_wins), 0) AS BIGINT) AS n_wins,
       CAST(coalesce(sum(n_draws), 0) AS BIGINT) AS n_draws,
       count(DISTINCT deck) AS n_decks
FROM (
  SELECT tournament_id, player_id, deck, NULL AS n_matches, NULL AS n_wins, NULL AS n_draws FROM player_decks
  UNION ALL
  SELECT tournament_id, player_id, NULL, n_matches, n_wins, n_draws FROM player_records)
GROUP BY player_id
