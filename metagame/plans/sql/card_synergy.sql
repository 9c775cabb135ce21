SELECT * FROM (
  WITH outcomes AS (
    SELECT d.tournament_id, d.player_id, coalesce(r.n_matches, 0) AS n_matches, coalesce(r.n_wins, 0) AS n_wins
    FROM player_decks d
    LEFT JOIN player_records r ON r.tournament_id = d.tournament_id AND r.player_id = d.player_id
  ), names AS (
    SELECT DISTINCT tournament_id, player_id, card_name FROM deck_cards WHERE card_name IS NOT NULL
  ), dn AS (
    SELECT o.*, n.card_name FROM outcomes o JOIN names n USING (tournament_id, player_id)
  ), singles AS (
    SELECT card_name, count(*) AS n FROM dn GROUP BY card_name
  ), pairs AS (
    SELECT a.card_name AS card_a, b.card_name AS card_b, count(*) AS support,
           CAST(sum(a.n_matches) AS BIGINT) AS n_matches, CAST(sum(a.n_wins) AS BIGINT) AS n_wins
    FROM dn a JOIN dn b ON a.tournament_id = b.tournament_id AND a.player_id = b.player_id
                        AND a.card_name < b.card_name
    GROUP BY a.card_name, b.card_name HAVING count(*) >= 20
  )
  SELECT p.card_a, p.card_b, p.support,
         p.support * (SELECT count(*) FROM player_decks) / (sa.n * sb.n) AS lift,
         p.n_matches, p.n_wins, CASE WHEN p.n_matches > 0 THEN p.n_wins / p.n_matches END AS win_rate
  FROM pairs p JOIN singles sa ON sa.card_name = p.card_a JOIN singles sb ON sb.card_name = p.card_b
)
