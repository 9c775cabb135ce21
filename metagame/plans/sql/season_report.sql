SELECT * FROM (
  WITH labels AS (SELECT tournament_id, season FROM seasons WHERE season IS NOT NULL),
  base AS (
    SELECT l.season, count(*) AS n_tournaments, CAST(sum(t.n_players) AS BIGINT) AS n_entrants
    FROM labels l LEFT JOIN tournaments t ON t.tournament_id = l.tournament_id GROUP BY l.season),
  nm AS (SELECT l.season, count(*) AS n_matches FROM matches m JOIN labels l USING (tournament_id) GROUP BY l.season),
  dc AS (SELECT l.season, d.deck, count(*) AS n FROM player_decks d JOIN labels l USING (tournament_id) GROUP BY l.season, d.deck),
  top AS (SELECT season, count(*) AS n_decks, arg_min(deck, (-n, deck)) AS top_deck, max(n) AS top_deck_players
          FROM dc GROUP BY season)
  SELECT b.season, b.n_tournaments, b.n_entrants, CAST(coalesce(nm.n_matches, 0) AS BIGINT) AS n_matches,
         CAST(coalesce(top.n_decks, 0) AS BIGINT) AS n_decks, top.top_deck, top.top_deck_players
  FROM base b LEFT JOIN nm USING (season) LEFT JOIN top USING (season)
)
