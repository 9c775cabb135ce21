SELECT tournament_id, player_id, deck, n_cards FROM player_decks
