SELECT tournament_id, player_id, card_type, card_name, card_url, card_count FROM deck_cards
