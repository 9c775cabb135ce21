SELECT dc.card_url, min(t.started_at) AS first_played, count(DISTINCT dc.tournament_id) AS n_tournaments,
       count(DISTINCT (dc.tournament_id, dc.player_id)) AS n_decks,
       CAST(sum(dc.card_count) AS BIGINT) AS copies
FROM deck_cards dc JOIN tournaments t ON t.tournament_id = dc.tournament_id
GROUP BY dc.card_url
