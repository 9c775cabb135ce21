SELECT * FROM (
  WITH outcomes AS (
    SELECT d.tournament_id, d.player_id, s.season, s.season_rank,
           coalesce(r.n_matches, 0) AS n_matches, coalesce(r.n_wins, 0) AS n_wins
    FROM player_decks d
    JOIN seasons s ON s.tournament_id = d.tournament_id AND s.season IS NOT NULL
    LEFT JOIN player_records r ON r.tournament_id = d.tournament_id AND r.player_id = d.player_id
  ), names AS (
    SELECT DISTINCT tournament_id, player_id, card_name FROM deck_cards WHERE card_name IS NOT NULL
  ), season_decks AS (
    SELECT season, count(*) AS n FROM outcomes GROUP BY season
  ), stats AS (
    SELECT o.season, o.season_rank, n.card_name, count(*) AS n_decks,
           CAST(sum(o.n_matches) AS BIGINT) AS n_matches, CAST(sum(o.n_wins) AS BIGINT) AS n_wins,
           count(*) / any_value(sd.n) AS usage
    FROM outcomes o JOIN names n USING (tournament_id, player_id)
    JOIN season_decks sd ON sd.season = o.season
    GROUP BY o.season, o.season_rank, n.card_name
  )
  SELECT card_name, season, season_rank, usage, win_rate,
         usage - lag(usage) OVER (PARTITION BY card_name ORDER BY season_rank) AS usage_change,
         win_rate - lag(win_rate) OVER (PARTITION BY card_name ORDER BY season_rank) AS win_rate_change
  FROM (SELECT *, CASE WHEN n_matches > 0 THEN n_wins / n_matches END AS win_rate FROM stats)
)
