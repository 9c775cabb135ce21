SELECT season, deck, n_players, n_players / sum(n_players) OVER (PARTITION BY season) AS share
FROM (
  SELECT s.season, d.deck, count(*) AS n_players
  FROM player_decks d JOIN seasons s ON s.tournament_id = d.tournament_id
  WHERE s.season IS NOT NULL GROUP BY s.season, d.deck)
