SELECT dc.tournament_id, dc.player_id, dc.card_url, dc.card_count, c.name, c.set_code
FROM deck_cards dc JOIN catalog c ON c.card_url = dc.card_url
WHERE c.set_code IN (
  SELECT DISTINCT season FROM deck_results
  WHERE win_rate IS NOT NULL AND season IS NOT NULL AND deck IS NOT NULL AND n_matches >= 10)
