SELECT c.set_code, c.name, CAST(sum(dc.card_count) AS BIGINT) AS copies
FROM deck_cards dc JOIN catalog c ON c.card_url = dc.card_url
WHERE c.name IS NOT NULL AND c.set_code IS NOT NULL AND c.set_code IN (
  SELECT DISTINCT season FROM deck_results
  WHERE win_rate IS NOT NULL AND season IS NOT NULL AND deck IS NOT NULL AND n_matches >= 10)
GROUP BY c.set_code, c.name
