SELECT season, CAST(rank AS INTEGER) AS rank, player_id, n_tournaments, n_matches, n_wins, n_draws, win_rate
FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY win_rate DESC, n_matches DESC, player_id) AS rank
  FROM (
    SELECT s.season, r.player_id, count(*) AS n_tournaments, CAST(sum(r.n_matches) AS BIGINT) AS n_matches,
           CAST(sum(r.n_wins) AS BIGINT) AS n_wins, CAST(sum(r.n_draws) AS BIGINT) AS n_draws,
           sum(r.n_wins) / sum(r.n_matches) AS win_rate
    FROM player_records r JOIN seasons s ON s.tournament_id = r.tournament_id
    WHERE s.season IS NOT NULL
    GROUP BY s.season, r.player_id
    HAVING sum(r.n_matches) >= 30))
WHERE rank <= 20
