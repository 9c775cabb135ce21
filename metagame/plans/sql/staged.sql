-- Staged tables and the deck results mart, written for DuckDB over the raw tables
-- tournament_docs, card_pages and card_sets. Each query's reference SQL is appended to this list
-- of common table expressions.
current_docs AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC) AS _pick
    FROM tournament_docs) WHERE _pick = 1
),
first_docs AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, source_file) AS _pick
    FROM tournament_docs
    WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000Z')
      AND try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') IS NOT NULL) WHERE _pick = 1
),
tournaments AS (
  SELECT id AS tournament_id, name,
         try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') AS started_at,
         organizer, format,
         CASE WHEN regexp_full_match(nb_players, '[0-9]+') THEN TRY_CAST(nb_players AS INTEGER) END AS n_players
  FROM current_docs
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000Z')
    AND try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') IS NOT NULL
),
doc_players AS (
  SELECT id AS tournament_id, unnest(players) AS p FROM current_docs
),
doc_lines AS (
  SELECT tournament_id, p.id AS player_id, unnest(p.decklist) AS l FROM doc_players
),
deck_cards AS (
  SELECT tournament_id, player_id, l.type AS card_type, l.name AS card_name, l.url AS card_url,
         l.count AS card_count
  FROM doc_lines
),
match_elems AS (
  SELECT id AS tournament_id, source_file, unnest(matches) AS m,
         unnest(range(1, len(matches) + 1)) AS match_seq
  FROM current_docs
),
matches AS (
  SELECT tournament_id, match_seq::INTEGER AS match_seq,
         m.match_results[1].player_id AS player1, m.match_results[1].score AS score1,
         m.match_results[2].player_id AS player2, m.match_results[2].score AS score2,
         CASE WHEN m.match_results[1].score > m.match_results[2].score THEN m.match_results[1].player_id
              WHEN m.match_results[2].score > m.match_results[1].score THEN m.match_results[2].player_id
         END AS winner
  FROM match_elems
  WHERE len(m.match_results) >= 2
    AND m.match_results[1].score IS NOT NULL AND m.match_results[2].score IS NOT NULL
),
all_lines AS (
  SELECT l.type AS card_type, l.name AS card_name, l.url AS card_url
  FROM (SELECT unnest(p.decklist) AS l
        FROM (SELECT unnest(players) AS p FROM tournament_docs))
),
wanted_urls AS (
  SELECT DISTINCT card_url FROM all_lines WHERE lower(card_type) = 'pokémon'
),
usable_pages AS (
  SELECT url AS card_url, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, html) AS _pick
    FROM card_pages
    WHERE status = 200
      AND regexp_matches(html, '<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-title(?:\s[^"]*)?"[^>]*>'))
  WHERE _pick = 1
),
catalog AS (
  SELECT card_url,
         trim(replace(replace(regexp_replace(
             regexp_extract(regexp_extract(html,
                 '(?s)<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-title(?:\s[^"]*)?"[^>]*>(.*?)</p\s*>', 1),
               '(?s)<a\b[^>]*>(.*?)</a\s*>', 1),
             '<[^>]*>', '', 'g'), '&#x27;', ''''), '&amp;', '&')) AS name,
         nullif(regexp_extract(card_url, '/cards/([^/]+)/', 1), '') AS set_code
  FROM usable_pages
  WHERE card_url IN (SELECT card_url FROM wanted_urls)
),
seasons AS (
  SELECT dc.tournament_id, max(s.set_rank) AS season_rank, arg_max(s.set_code, s.set_rank) AS season
  FROM deck_cards dc
  LEFT JOIN catalog c ON c.card_url = dc.card_url
  LEFT JOIN card_sets s ON s.set_code = c.set_code
  GROUP BY dc.tournament_id
),
player_decks AS (
  SELECT tournament_id, player_id,
         string_agg(card_name || ' x' || CAST(card_count AS VARCHAR), ', ' ORDER BY card_name, card_count) AS deck,
         CAST(sum(card_count) AS BIGINT) AS n_cards
  FROM deck_cards GROUP BY tournament_id, player_id
),
match_sides AS (
  SELECT tournament_id, match_seq, player1 AS player_id, winner FROM matches
  UNION ALL
  SELECT tournament_id, match_seq, player2 AS player_id, winner FROM matches
),
player_records AS (
  SELECT tournament_id, player_id, count(*) AS n_matches,
         count(*) FILTER (WHERE player_id = winner) AS n_wins,
         count(*) FILTER (WHERE winner IS NULL) AS n_draws
  FROM match_sides GROUP BY tournament_id, player_id
),
deck_totals AS (
  SELECT d.deck, d.tournament_id, CAST(sum(r.n_matches) AS BIGINT) AS n_matches,
         CAST(sum(r.n_wins) AS BIGINT) AS n_wins, CAST(count(*) AS BIGINT) AS n_players
  FROM player_decks d
  LEFT JOIN player_records r ON r.tournament_id = d.tournament_id AND r.player_id = d.player_id
  GROUP BY d.deck, d.tournament_id
),
deck_results AS (
  SELECT t.deck, t.tournament_id, t.n_matches, t.n_wins,
         CASE WHEN t.n_matches > 0
              THEN CAST((200 * t.n_wins + t.n_matches) // (2 * t.n_matches) AS DOUBLE) / 100 END AS win_rate,
         s.season_rank, s.season, t.n_players
  FROM deck_totals t LEFT JOIN seasons s ON s.tournament_id = t.tournament_id
)
