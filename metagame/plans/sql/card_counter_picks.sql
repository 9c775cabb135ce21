SELECT * FROM (
  WITH both_decked AS (
    SELECT m.*, d1.deck AS deck1, d2.deck AS deck2, s.season
    FROM matches m
    JOIN player_decks d1 ON d1.tournament_id = m.tournament_id AND d1.player_id = m.player1
    JOIN player_decks d2 ON d2.tournament_id = m.tournament_id AND d2.player_id = m.player2
    JOIN seasons s ON s.tournament_id = m.tournament_id AND s.season IS NOT NULL
  ), sides AS (
    SELECT tournament_id, season, player1 AS player_id, deck1 AS pick, deck2 AS opponent,
           coalesce(player1 = winner, false) AS won, winner IS NULL AS draw FROM both_decked
    UNION ALL
    SELECT tournament_id, season, player2, deck2, deck1,
           coalesce(player2 = winner, false), winner IS NULL FROM both_decked
  ), names AS (
    SELECT DISTINCT tournament_id, player_id, card_name FROM deck_cards WHERE card_name IS NOT NULL
  )
  SELECT s.season, n.card_name, s.opponent, count(*) AS n_matches, count(*) FILTER (WHERE s.won) AS n_wins,
         count(*) FILTER (WHERE s.draw) AS n_draws, count(*) FILTER (WHERE s.won) / count(*) AS win_rate
  FROM sides s JOIN names n USING (tournament_id, player_id)
  GROUP BY s.season, n.card_name, s.opponent HAVING count(*) >= 20
)
