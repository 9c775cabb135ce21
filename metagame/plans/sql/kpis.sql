SELECT (SELECT count(DISTINCT deck) FROM deck_results) AS n_decks,
       (SELECT count(DISTINCT name) FROM catalog) AS n_cards,
       (SELECT count(DISTINCT tournament_id) FROM deck_cards) AS n_tournaments
